"""Operators that prepare text corpora for training language models.

Each module holds one operator with its parameters as keyword arguments, and a function
of ``(spark, data_dir)`` that applies it to the stored tables.
"""
