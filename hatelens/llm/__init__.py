"""Operators that prepare text corpora for language-model training.

Each module holds one operator that takes DataFrames, and one job over a folder of tables.
``corpus_pipeline.py`` at the top of the repository chains five of them.
"""
