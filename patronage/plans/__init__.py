"""Runnable jobs.

Each job takes a SparkSession and the input table directory, and returns its result as a DataFrame. Jobs
that persist data also take an ``output`` directory, which defaults to a new directory
under ``spark.checkpoint.dir``.
"""
