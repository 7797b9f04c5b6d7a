"""Predefined queries. Each takes a SparkSession and the input table directory, and returns a DataFrame.

Jobs write to the lake whose configuration file is set in ``spark.shelfmill.config``. If that is unset, they
write to a new lake in the scratch directory. Streaming backfills always use a new scratch lake.
"""
