"""tidewatch: Spark jobs for device telemetry, scored history, text feeds and account profiles.

Every operator is a function from DataFrames to a DataFrame built from Spark SQL expressions, so
the same code serves a small local test and a cluster-sized table. Modules:

- ``tidewatch.sources``   readers and writers: tables, text, delimited lines, JSON text, evolving
  Parquet, the scored history store, message feeds, sinks and quarantine tables.
- ``tidewatch.functions`` column expressions: tokenising, JSON field typing, event time, id-number
  fields, exact percentages, multi-literal replacement, alert payloads.
- ``tidewatch.operators`` composite transforms: distributions and shares, device liveness,
  readings decoding, top-k.
- ``tidewatch.streaming`` Structured Streaming jobs: windowed and running counts, offset audit and
  the disconnect detector.
- ``tidewatch.plans``     the named jobs, each ``(spark, tables_dir) -> DataFrame``.
"""

__version__ = "0.1.0"
