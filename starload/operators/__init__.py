"""DataFrame operators: reshaping, lookups, the calendar, table maintenance and analytics."""
