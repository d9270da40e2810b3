"""Runnable jobs: each takes a SparkSession and the folder holding the input tables.

Input tables are ``{tables_dir}/{name}.parquet``. Jobs that write keep their files in a new
folder under the session's shared checkpoint folder, and return the result as a DataFrame.
"""
