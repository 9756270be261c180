"""Batch jobs. Each takes a SparkSession and an input directory, and returns its main result.

Jobs that write output also take `output_dir`, which defaults to a new directory under
`spark.checkpoint.dir`. Each `*_sql` module holds the DuckDB reference queries for the matching job
module, which the tests use to compute expected results.
"""
