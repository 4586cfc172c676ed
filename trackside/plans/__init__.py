"""Runnable jobs: each takes a SparkSession and a data directory and returns a DataFrame.

A job wires the rail logic to its inputs, outputs and reference times. Jobs that write take an
``output_dir``, which defaults to a new directory under ``spark.checkpoint.dir``.
"""
