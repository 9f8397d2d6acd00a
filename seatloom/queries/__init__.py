"""Predefined queries. Each takes a SparkSession and a data directory and returns a DataFrame.

Queries never modify the data directory. Those that write or modify tables use a temporary warehouse;
call the underlying job in `seatloom.plans` or `seatloom.streaming` directly to persist its output.
"""
