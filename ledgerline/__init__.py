"""ledgerline: config-driven sales ELT and reporting on Apache Spark.

The package loads three feeds (delivered sales files, a paged customer API and a
per-customer weather API) through bronze, silver and gold zones, keeps the fact
and dimension tables, and serves sales reports over them.  Every job is a
DataFrame function on the public PySpark API:

* ``sources``    readers and writers, and executor-side HTTP fetching
* ``functions``  column expressions and payload schemas
* ``operators``  reusable DataFrame -> DataFrame building blocks
* ``plans``      the queries: loads, checks and reports, written declaratively
* ``pipelines``  the stateful jobs that write zones, tables, views and the audit log
* ``streaming``  Structured Streaming versions of the loads
"""

__version__ = "0.1.0"
