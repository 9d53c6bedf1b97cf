"""Batch jobs.

Each job takes a SparkSession and a data directory and returns a DataFrame. Jobs that write output
also take ``out_dir`` and write only to their own subdirectories of it. If it is omitted, they use a
new directory under ``spark.checkpoint.dir``.
"""
