"""Landing-zone listing and scans of landed files and stored tables."""
