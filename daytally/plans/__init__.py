"""Predefined queries. Each takes a SparkSession and a directory of input tables and returns a DataFrame.

Queries that write use a temporary store, initialized from the input tables and located in the cluster's
shared scratch directory, so the input is never modified. Pass ``store_root`` to keep the result instead.

If a query can be expressed in SQL, its package contains a ``.sql`` file of the same name. This is an
independent reference implementation in DuckDB SQL, which the tests compare the query's output against.
"""
