"""End-to-end batch jobs. Each job is ``job(spark, source_dir, ...)`` and returns a DataFrame."""
