"""Operators that prepare text and vector corpora for training language models.

Each module holds one operator that takes and returns DataFrames; ``corpus_jobs``
applies them to the tables of a folder.
"""
