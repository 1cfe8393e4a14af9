"""Job definitions, with one package per domain.

In each package, ``jobs`` contains the entry points, which take a SparkSession and a data
directory. Its sibling modules implement the logic as DataFrame transformations, and ``duckdb_sql``
provides the reference queries that the tests compare job output against.
"""
