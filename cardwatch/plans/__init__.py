"""Runnable jobs: each reads the tables in a data folder and returns a DataFrame.

Every job has the signature ``job(spark, data_dir, ...)``.  Reference SQL
for a job, where its result can be stated in SQL, sits beside it as a
module constant (DuckDB dialect, tables registered as views by name).
"""
