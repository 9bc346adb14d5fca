"""Preparation of language-model training text: filters, deduplication, extraction and mixing.

Every operator takes DataFrames and column names, so it runs on any table that holds an id and a
text. ``corpus_pipeline.py`` at the top of the repository chains five of them.
"""
