"""Operators that turn a corpus of web text into training data for language models.

Each module holds one operator over DataFrames; :mod:`sparkwell.llm.queries` applies them to
the corpus tables, and ``corpus_pipeline.py`` chains five of them.
"""
