"""Card and loan analytics on Apache Spark.

The package cleans a card bank's raw customer, branch, transaction and loan
records, publishes them as tables, answers account-service requests (ZIP and
month listings, monthly statements, customer lookups and edits, date-range
listings) and computes the bank's reports, all as DataFrame plans that Spark
optimises and distributes.

Layout:

* ``functions``  column expressions (name casing, phone formats, date keys,
  money rules, parameter validators, printable lines)
* ``operators``  DataFrame-to-DataFrame building blocks (cleaning, holder
  resolution, de-duplication, graph grouping, k-means, sketches)
* ``sources``    readers and writers (raw tables, JSON exports, loan feed,
  CSV, JDBC, catalog tables)
* ``plans``      end-to-end jobs, each a function of ``(spark, tables_dir)``
* ``streaming``  Structured Streaming jobs over arriving transactions and edits
"""

__all__ = ["functions", "operators", "sources", "plans", "streaming"]
