"""Operators for building text corpora: language, quality, toxicity, licences,
near-duplicates, nearest vectors, tokenizing, packing, token files and sharding.

Each module holds one operator with a general interface on DataFrames;
:mod:`newsloom.llm.queries` applies them to the stored tables.
"""
