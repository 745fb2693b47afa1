"""Batch jobs. Each takes a SparkSession and a data directory and returns its result as a DataFrame.

Jobs that write tables also take ``out``, the output directory. If it is omitted, they write to a
scratch directory that exists for the lifetime of the Spark application.
"""
