"""Operators that prepare text corpora for language-model training.

Each module holds one operator with its own interface plus a ``*_report`` job of
``(spark, tables_dir)`` that applies it to the whole ``documents`` table.
"""
