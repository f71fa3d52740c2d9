"""Marketing-spend and customer-value analytics on Spark DataFrames.

The package turns raw advertising spend, revenue, leads and multi-channel sales tables into
feature tables, fits and gates revenue, leads and customer-value models, scores budgets and
what-if scenarios in bulk, profiles data quality and keeps results current with Structured
Streaming. Every job is a function over DataFrames or over a folder of Parquet tables.

Subpackages:

* ``sources``   -- reading source tables, typed loads, pasted sheets, table writes.
* ``functions`` -- column expressions (seasons, ratios, seeded draws, date keys).
* ``operators`` -- reusable DataFrame operators (reshaping, ranking and splits, updates,
  profiling, least squares, feature preparation).
* ``plans``     -- end-to-end batch jobs, each ``job(spark, source_dir, ...)``.
* ``streaming`` -- restartable incremental jobs built on Structured Streaming.
"""

__all__ = ["functions", "operators", "plans", "sources", "streaming"]
