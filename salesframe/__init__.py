"""salesframe: retail sales analytics on Spark DataFrames.

The package turns store exports (order sheets, return sheets, manager sheets,
CSV landing folders and workbooks) into typed Spark tables, checks and
repairs their quality, and reports on revenue, cost, profit, regional
manager performance and product returns.

Layout:

* ``functions`` - reusable column expressions (flag parsing, CSV field
  splitting, name normalisation, value type tests, percentages).
* ``sources`` - readers and writers: parquet tables, staged CSV lines,
  CSV export, catalog tables, workbooks.
* ``operators`` - DataFrame-to-DataFrame reports and checks. They do no I/O
  and never collect.
* ``plans`` - jobs that bind a folder of tables to the operators, and run
  the writing steps (quarantine tables, catalog replacement, loads).
* ``streaming`` - Structured Streaming jobs that keep tables current as
  deliveries arrive.
"""

__version__ = "0.1.0"
