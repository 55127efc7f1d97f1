"""starforge: raw files to checked, query-ready star schemas on Spark.

The package is a set of plain functions over Spark DataFrames and Columns:

* ``sources``   readers for the raw formats (CSV, JSON lines, JSON trees,
                statistical-package files, code-label files) and typed staging.
* ``functions`` scalar Column helpers (time conversions, text clean-up, casts).
* ``operators`` reusable relational steps: keyed merges, dense ids, latest-per-key,
                pivots, profiling and data-quality checks, table sinks.
* ``plans``     the end-to-end jobs: music star (four load styles), keyed session
                tables, post wrangling and the arrivals star.
* ``streaming`` Structured Streaming ingestion and incremental star maintenance.
"""

__all__ = ["sources", "functions", "operators", "plans", "streaming"]
