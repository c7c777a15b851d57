"""End-to-end jobs: each takes ``(spark, data_dir)`` plus keyword parameters and returns a DataFrame."""
