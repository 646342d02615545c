"""Operators that prepare text for training language models.

Each module holds one operator over tables of documents, pages or
conversations, and a job of ``(spark, data_dir)`` that applies it to a whole
table. Nothing else in the library imports this subpackage.
"""
