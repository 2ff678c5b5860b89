"""Named queries over a folder of Parquet tables.

Every query is a function ``(spark, base_dir) -> DataFrame`` that reads the
tables it needs from ``base_dir`` and returns a lazy DataFrame.
"""
