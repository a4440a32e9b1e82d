"""Predefined queries that take ``(spark, data_dir)`` and run on a Parquet export of the shop site."""
