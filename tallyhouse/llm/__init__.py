"""Preparing text corpora for language-model training, as Spark jobs.

Each module holds one operator with its general interface and a ready-made
query over the corpus tables (``documents``, ``pages``, ``conversations``).
"""
