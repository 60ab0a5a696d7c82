"""Quayside: lakehouse loads and event-stream analytics as Spark DataFrame jobs.

The package is organised by what a data team touches:

* ``functions``  - column expressions (text cleaning, time parsing, JSON slots, code tables)
* ``sources``    - reading and writing tables: bronze scans, incremental marks, landing, sinks
* ``operators``  - reusable DataFrame operators: dedup, upserts, change feeds, event-time
                   windows with lateness, as-of and interval joins, table upkeep
* ``plans``      - the domain jobs assembled from those operators (commerce, flights, edits, sensors)
* ``streaming``  - Structured Streaming forms of the jobs, with checkpoints and sinks
"""

__all__ = ["functions", "sources", "operators", "plans", "streaming"]
