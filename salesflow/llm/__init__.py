"""Preparing text corpora for language-model training: filtering, deduplication, mixing, output.

Each module holds one operator that takes and returns DataFrames; ``queries`` applies them to
the tables of one folder.
"""
