"""Runnable jobs: read a data folder, run operators, return or write results.

Each job takes a SparkSession and the folder holding the Parquet tables, plus
its own parameters with defaults.  Where a job has a plain-SQL statement of
its result, it sits beside the job as a constant named `<JOB>_SQL`, written
for DuckDB over views named after the tables; tests compare the two.
"""
