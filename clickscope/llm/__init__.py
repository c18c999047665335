"""Operators that prepare text and vectors for training language models.

Every module holds one operator: functions from DataFrames to DataFrames, and a
``*_job(spark, base_dir)`` that applies it to the ``documents`` (or ``embeddings``)
table with production settings.
"""
