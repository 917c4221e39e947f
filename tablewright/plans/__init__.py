"""Prebuilt jobs, organized into one package per domain.

A function that takes ``(spark, data_dir)`` reads its tables from that directory and returns its
result. Intermediate data is written to a new directory under ``spark.checkpoint.dir``. Functions
named ``run_...`` are the CLI entry points, and take tables and an output directory instead.

Jobs that can be expressed in plain SQL have a DuckDB reference query in a file of the same name;
the tests compare the two results.
"""

# Random seed for the jobs' sampling and resampling, so that reruns return the same rows.
SEED = 12345
