"""sparkwell: vehicle-trip, fleet-telemetry and cohort-study analytics as Spark jobs.

The package is organised by layer:

* ``functions``  -- Column -> Column helpers (rounding, time zones, formatting, tails).
* ``sources``    -- declared table schemas, readers, CSV and workbook sources and sinks.
* ``operators``  -- reusable DataFrame -> DataFrame building blocks (deduplication,
  interval expansion, range joins, grid interpolation, merge-on-read tables).
* ``plans``      -- the analyses themselves, one module per domain.
* ``streaming``  -- incremental, restartable versions of the ingest and merge jobs.
"""

__version__ = "0.1.0"
