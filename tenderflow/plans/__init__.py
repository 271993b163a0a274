"""Named queries over a data directory: functions of ``(spark, data_dir)`` that return a DataFrame.

Each query passes the directory's tables to operators or jobs. Any job output is written to a new
scratch directory; call the job directly to choose the output location.

Where a result can be expressed in plain SQL, a ``*_SQL`` constant next to the query provides a
simple single-node reference implementation for DuckDB. The tests check the Spark result against it.
"""
