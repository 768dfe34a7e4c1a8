"""Preparation of text corpora for language-model training.

Each module holds one operator over a table of documents, with its own
parameters and full outputs, and one function of ``(spark, tables_dir)`` that
applies it to the whole ``documents`` table with production settings.
"""
