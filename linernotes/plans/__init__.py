"""Batch jobs and reports, one package per domain.

In each package, ``queries`` runs the jobs over a directory of snapshot tables, and ``sql`` defines
the equivalent DuckDB queries that the tests use as a reference.
"""
