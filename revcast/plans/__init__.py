"""End-to-end jobs.  Each public job is a function of ``(spark, tables_dir)``
that reads the named input tables from ``tables_dir`` and returns a
DataFrame.  Jobs that store tables write them under the cluster's shared
folder (``spark.checkpoint.dir``) and return what they stored, read back.

Where plain SQL can state a job's result, the job's module carries it as a
``*_SQL`` constant over views named like the input tables; the tests run it
in DuckDB and compare."""
