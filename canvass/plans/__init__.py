"""Runnable jobs: each reads the tables under a data folder and returns a DataFrame.

Every job takes ``(spark, data_dir)``, where ``data_dir`` holds one Parquet
file per table (``survey_expanded.parquet`` and so on).  Next to a job whose
result can be stated in SQL sits that SQL (for DuckDB over the same tables),
used to test the job.
"""
