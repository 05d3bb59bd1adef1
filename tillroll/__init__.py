"""tillroll: grocery purchase and price analytics on Apache Spark.

The package turns receipts and typed-in purchase lines into validated store,
purchase and line-item tables, and reports price statistics, the largest price
swings, monthly spending and six-month spending forecasts for one user or for
every user in a single job.

Layout:

* ``tillroll.schemas``   declared schemas of every table.
* ``tillroll.sources``   table readers, receipt file scans and table writers.
* ``tillroll.functions`` column expressions (parsing, money, labels, ids).
* ``tillroll.operators`` DataFrame -> DataFrame building blocks.
* ``tillroll.plans``     composed batch jobs (loads, reports, insights).
* ``tillroll.streaming`` Structured Streaming versions of the loads and reports.
"""

__version__ = "0.1.0"
