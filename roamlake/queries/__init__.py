"""Predefined queries. Each takes a SparkSession and a directory of input tables, and returns a DataFrame.

They only connect inputs to ``plans``, ``jobs``, ``streaming`` and ``models``. Jobs write to a scratch directory.
"""
