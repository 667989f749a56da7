"""gridwalk: lap-timing and telemetry analytics on Apache Spark.

The package turns raw motorsport timing data (calendar, rosters, laps, tyre
stints, pit stops, position changes, car telemetry, landed API responses and
stream messages) into typed tables, per-lap features, dashboard tables,
lap-time models and live joins, all as Spark DataFrame plans.

Layout:

* ``sources``   readers for stored tables, landed API responses, calendar
  files and stream messages.
* ``functions`` column expressions (time parsing, codes, hashing, key text).
* ``operators`` reusable DataFrame -> DataFrame steps (lap dedup, stint
  assignment, interval placement of telemetry, quality checks, ledgers).
* ``plans``     end-to-end jobs built from those steps (features, dashboards,
  loads, splits, models).
* ``streaming`` Structured Streaming jobs over the position and telemetry
  topics.
* ``jobs``      one function per named job taking ``(spark, tables_dir)``.
"""

__version__ = "0.1.0"
