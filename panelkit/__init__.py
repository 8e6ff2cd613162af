"""panelkit: panel analytics on Spark.

Turns wide statistical tables into tidy entity-by-year tables, decodes
dimensions packed into column names, enriches facts from lookup tables and
answers the questions a dashboard asks (filtered totals, top-k rankings,
yearly snapshots and trends), all as lazy DataFrame transformations.

Layout:

* ``functions``  column expressions (name quoting, decoding, formatting)
* ``sources``    declared schemas and readers (parquet, CSV, guarded loads)
* ``operators``  reusable ``DataFrame -> DataFrame`` steps
* ``plans``      end-to-end jobs taking ``(spark, folder, ...)``
* ``streaming``  Structured Streaming versions of the incremental jobs
"""

__version__ = "0.1.0"
