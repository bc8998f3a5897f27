"""Structured Streaming jobs.

Each job is a :class:`~viewrank.streaming.job.StreamJob` configured by settings, with a function that
runs it once over a directory of topics. Each ``*_sql`` module holds DuckDB reference queries for the
corresponding job module; the tests compare their results.
"""
