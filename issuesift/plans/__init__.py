"""Jobs: each reads the stored tables from a folder and composes operators.

Every job is a function of `(spark, tables_dir)` returning a DataFrame.  Jobs
that also have a plain-SQL statement of their result carry it as a module
constant ending in `_SQL`, written for DuckDB over the same tables registered
as views under their names; the tests compare each job with its statement.
"""
