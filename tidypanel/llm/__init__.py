"""Preparation of text corpora for language-model training: search, de-duplication,
licence recognition, tokenisation, quality scoring, sharding and sequence packing.

Each module holds one operator that takes DataFrames; ``jobs`` applies them to the tables
``documents``, ``labels`` and ``embeddings`` of a source folder.
"""
