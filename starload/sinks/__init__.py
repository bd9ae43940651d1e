"""Sinks: export of warehouse tables to SQL databases."""
