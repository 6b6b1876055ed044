"""Batch jobs. Each takes a SparkSession and an input directory and returns a DataFrame.

Jobs that write output also take ``output_dir``, which defaults to a new directory under
``spark.checkpoint.dir``. The ``sql`` directory contains equivalent queries in plain SQL.
"""
