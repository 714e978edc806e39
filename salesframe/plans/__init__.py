"""Jobs over a folder of store tables.

Each job takes ``(spark, tables_dir)``, reads the parquet tables it needs
from that folder, runs the operators and returns a DataFrame. Jobs with a
writing step (quarantine tables, catalog replacement, loads, exports) run it
under the session's shared checkpoint folder before returning.

Where a job's result can be stated in SQL, the module holds that statement
as a constant (``<NAME>_SQL``) written for DuckDB over views named after the
tables; the tests compare each job with it.
"""
