"""Whole jobs: each reads the stored tables under a root folder and returns a DataFrame.

Every job function takes ``(spark, root)`` where ``root`` holds one Parquet
dataset per table. Jobs that deliver files write them under a fresh run
folder in the session's work folder (``spark.checkpoint.dir``) unless an
output path is given.
"""
