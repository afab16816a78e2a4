"""Built-in queries. Each takes a SparkSession and an input directory and returns a DataFrame.

The input directory is never modified. Queries that run a job write their tables to a new directory
under `spark.checkpoint.dir`; to choose the output location, call the job directly.
"""
