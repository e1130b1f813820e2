"""End-to-end jobs. Each job is a function of ``(spark, tables_dir)`` returning a DataFrame."""
