"""Runnable batch jobs. Each takes a SparkSession and a directory of input tables, and returns a DataFrame.

Jobs that write output also take `output_dir`, which defaults to a new directory under `spark.checkpoint.dir`.
A DuckDB query of the same name next to each job serves as an independent reference implementation for the tests.
"""
