"""Batch jobs: each reads source tables, applies the business rules and returns a DataFrame.

Every job takes ``(spark, source_dir)``. Jobs that write tables also take ``target_dir``; if it is
omitted, they write to a new directory in the cluster's shared scratch space.

Each ``*_sql`` module contains DuckDB reference queries for the corresponding job module. The test
suite validates job output against those queries.
"""
