"""Batch reports and jobs, each a function of a session and the folder that holds the topics.

A module named ``*_sql`` states its neighbour's results in DuckDB SQL; the tests compare the two.
"""
