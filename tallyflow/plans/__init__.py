"""Job definitions, grouped by domain.

A job is a function that takes a SparkSession and a data directory and returns a DataFrame. Jobs that write a table
also take an ``output_dir``, which defaults to a new directory under ``spark.checkpoint.dir``. If a job can be
expressed in plain SQL, tests compare its result with the reference query in an adjacent ``.sql`` file of the same name.
"""
