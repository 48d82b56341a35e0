"""Named queries over a folder holding one Parquet file per input table.

Each query is a function ``(spark, data_dir) -> DataFrame``.
"""
