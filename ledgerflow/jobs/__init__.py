"""Runnable jobs: each reads a landing folder and returns one result.

A job takes ``(spark, data_dir)``, reads the named tables it needs from
``data_dir``, picks the business day (the newest ``run_dt`` landed) where
the work is per day, and returns a lazy DataFrame.  Beside each job sits
the SQL that states the same result for DuckDB over the same tables,
used by the test suite as an independent check.
"""
