"""Predefined queries over a directory of laboratory tables, each a function of (spark, data_dir).

The data directory is read-only. Queries write tables and exports to a new scratch directory, or to
``output`` where supported, which persists them across runs. The ``*_sql`` modules define the
equivalent DuckDB reference queries that the tests compare results against.
"""
