"""Spark jobs and reports.

Each function taking ``(spark, data_dir)`` reads the tables in a data directory (see ``plinth.tables``)
and returns a DataFrame. Jobs that write data also take an ``output`` directory, which defaults to a new
one under ``spark.checkpoint.dir``, and compute their result from the written output.
"""
