"""Predefined jobs and reports over a folder of input tables.

Each function takes a Spark session and the input folder, and returns a DataFrame. Functions that write
tables also take an `output_dir`, which defaults to a new folder under `spark.checkpoint.dir`.

Each module ending in `_sql` is a plain DuckDB SQL reference implementation of its sibling module and is
not designed to scale. The tests compare the results of the two.
"""
