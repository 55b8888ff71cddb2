"""Analytics queries and jobs, with one package per domain.

A *query* is a function that takes a session and a data folder and returns one table. A *job* (see ``job``) takes
DataFrames and produces several related tables. Each package's ``sql`` module provides DuckDB reference
implementations of the exact queries, which the tests compare with the Spark results.
"""
