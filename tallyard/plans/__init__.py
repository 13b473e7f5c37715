"""Spark jobs. Each takes a SparkSession and a directory of input tables, and returns a DataFrame.

Jobs that write tables also take ``out_dir``, which defaults to a new directory under ``spark.checkpoint.dir``.
Each module has a ``MODULE_sql`` counterpart with plain SQL reference implementations, and the tests compare the two.
"""
