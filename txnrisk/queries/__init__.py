"""Predefined queries. Each takes a SparkSession and the source table directory, and returns a DataFrame.

Queries that write output use a scratch directory under `spark.checkpoint.dir`. To keep the output, call the
job in `txnrisk.plans` that the query wraps, or use the command line.
"""
