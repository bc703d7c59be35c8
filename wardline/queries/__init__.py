"""Predefined queries over a warehouse folder containing one ``<table>.parquet`` per table.

Every query is a function that takes ``(spark, folder)``. Queries that write files also accept an
``output`` folder, which defaults to a scratch folder. A ``*_SQL`` constant next to a query is the
equivalent DuckDB SQL; the tests check that both return the same result.
"""
