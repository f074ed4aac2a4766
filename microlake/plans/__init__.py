"""End-to-end jobs and analytic queries over the lake.

Query functions take ``(spark, lake_dir)`` where ``lake_dir`` is a folder
holding one Parquet table per name (``<lake_dir>/<table>.parquet``).  Jobs that
convert files take explicit source and target paths.
"""
