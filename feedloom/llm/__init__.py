"""Operators that prepare text corpora for training language models.

Each module holds one operator that works on any DataFrame with the named
columns; ``queries`` applies them to the stored corpus tables.
"""
