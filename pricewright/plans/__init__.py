"""Predefined jobs. Each takes a SparkSession and a directory of input tables, and returns a DataFrame.

Jobs that write output also accept an ``output_dir``, which defaults to a new directory under the session's
``spark.checkpoint.dir``.
"""
