"""Operators that prepare text corpora for language-model training.

Each module holds one operator with a general interface over DataFrames of
documents (``doc_id``, ``text`` and any further columns) and one job of
``(spark, base_dir)`` that applies it to the ``documents`` table.
"""
