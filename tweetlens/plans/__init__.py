"""The jobs: each is callable as ``job(spark, tables_dir, ...)`` and returns a DataFrame."""
