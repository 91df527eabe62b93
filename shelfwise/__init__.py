"""shelfwise: retail purchasing, sales and inventory analytics on Apache Spark.

Raw purchase, sales, invoice, price-list and stock tables are reduced to one
vendor-by-product profitability summary, and everything else (dashboard
extracts, procurement analysis, profiling, statistical tests, a vendor
classifier, BI-style measures, streaming and incremental refresh) is built on
it as composable DataFrame operations.

Layout:

* ``sources``   -- reading raw tables with declared schemas, catalog ingest, CSV sinks.
* ``functions`` -- Column builders (guarded ratios, text cleaning, labels),
  distributed ranking and exact quantiles, Student's t helpers.
* ``operators`` -- DataFrame -> DataFrame operators grouped by subject.
* ``plans``     -- jobs of (spark, data_dir) that wire operators to tables and sinks.
* ``streaming`` -- Structured Streaming jobs over arriving sales files.
"""

__version__ = "0.1.0"
