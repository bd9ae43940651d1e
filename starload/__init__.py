"""starload: a PySpark batch engine that turns dated CSV and JSON snapshots into a star-schema warehouse.

Modules:

* ``sources``   – landing-zone listing, dataset discovery, dated snapshot selection, CSV/JSON/table scans.
* ``functions`` – column expressions: path parsing, file naming, date parts, set-number parsing.
* ``operators`` – DataFrame operators: reshaping, lookups, calendar, table maintenance (create-only
  writes, staged overwrites, insert-only merges, scalar updates), catalogue and collection analytics.
* ``plans``     – the jobs built from those operators: dimensions, the fact, full and daily loads, reports.
* ``streaming`` – Structured Streaming versions of the arrival counts, the owned-sets fact and the profile upsert.
* ``sinks``     – JDBC export of warehouse tables.
"""

__all__ = ["functions", "operators", "plans", "sinks", "sources", "streaming"]
