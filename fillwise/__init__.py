"""fillwise: order-to-shipment reconciliation on Apache Spark.

The package loads order and warehouse-shipment export feeds, validates and
normalises them, keeps the latest version of every shipment, links shipments
to orders (directly by reference, or by an unambiguous product match) and
reports fill rates, unfulfilled orders and untraceable shipments, with data
quality checks at every layer.

Layout:

* ``fillwise.functions`` - column expressions (cleaning, parsing, metrics).
* ``fillwise.sources``   - readers for the export tables and CSV feeds,
  header checks, table sinks and layer publishing.
* ``fillwise.operators`` - DataFrame-to-DataFrame operators: validation,
  deduplication, matching, marts and quality checks.
* ``fillwise.plans``     - the named jobs, each a function of
  ``(spark, data_dir)`` returning a DataFrame, plus the end-to-end runs.
* ``fillwise.streaming`` - Structured Streaming versions of the loaders and
  the shipment state.
"""

__all__ = ["functions", "sources", "operators", "plans", "streaming"]
