"""End-to-end jobs. Each public job takes ``(spark, root)`` where ``root`` is
the folder holding the input tables, and returns a DataFrame. Jobs that write
(ledgers, replicas, archives, extracts) write below the shared folder named by
``spark.checkpoint.dir``; their DataFrame reports what was written.

Where a job's result can be stated in SQL, the module keeps that statement
next to the job (``*_SQL`` constants, DuckDB dialect, tables as views under
their names) so tests can compare the two.
"""
