"""Named jobs over a delivery history.

Every job is a function of ``(spark, data_dir)`` returning a DataFrame, where
``data_dir`` holds the ``order_export``, ``shipment_export`` and
``feed_files`` tables as Parquet. Jobs that change tables (loads, model
builds, publishing, incremental and streaming runs) also take the folder
they write to; by default a fresh folder under ``spark.checkpoint.dir``.
"""
