"""Predefined queries. Each takes a SparkSession and a shop directory and returns a DataFrame.

Queries run the jobs and operators with default parameters. Those that persist output write it to
a new directory under ``spark.checkpoint.dir`` and return the data read back from it.

A companion ``<module>_sql`` module provides reference implementations in plain DuckDB SQL, using
brute force in place of the library's optimizations. The tests compare the two.
"""
