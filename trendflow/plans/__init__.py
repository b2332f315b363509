"""End-to-end jobs: each reads the tables in a data folder and returns a DataFrame.

Every job takes ``(spark, data_dir)``; ``data_dir`` holds the tables as
``<name>.parquet``.
"""
