"""Preparation of language-model training text: sharding, filtering, deduplication, packing.

Every module holds one operator over DataFrames and a thin `run_*` function
that applies it to the tables in a folder.  Nothing outside this package
imports it.
"""
