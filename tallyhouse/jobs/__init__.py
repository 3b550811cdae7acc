"""Runnable jobs and named queries.

Each query function takes a ``SparkSession`` and the folder holding the raw
feeds and returns a DataFrame; jobs that write tables also take an output
folder.
"""
