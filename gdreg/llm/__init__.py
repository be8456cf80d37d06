"""Operators that prepare text corpora for training language models.

Each module holds one operator over DataFrames; ``queries`` applies them with
production settings to a folder of tables, and the top-level module
``corpus_pipeline`` chains five of them.
"""
