"""Batch jobs. Each takes a session and a configuration, writes any outputs and returns its result.

Where possible, a companion ``*_sql`` module provides equivalent DuckDB SQL queries. The tests check
the job results against these reference queries.
"""
