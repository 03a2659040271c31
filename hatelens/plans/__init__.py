"""Runnable jobs. Each takes ``(spark, data_dir)``, where ``data_dir`` holds the
input tables as ``<name>.parquet``, and returns the job's result DataFrame.
Jobs that persist a table write it under the session's checkpoint folder (or
an explicit ``out_dir``) and return the table read back.
"""
