"""Preparation of text corpora for training language models.

Each module holds one operator over a DataFrame of documents and a job ``(spark, source_dir)``
that applies it to a whole table.
"""
