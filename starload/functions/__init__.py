"""Column expressions used across the operators."""

from starload.functions.dates import date_parts, utc_date
from starload.functions.paths import derive_file_name, path_date, split_first

__all__ = ["date_parts", "derive_file_name", "path_date", "split_first", "utc_date"]
