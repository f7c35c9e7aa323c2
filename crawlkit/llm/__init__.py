"""Preparing training text for language models: extraction, tokenising, deduplication, filtering, packing and sharding.

Each operator takes DataFrames and column names and returns a DataFrame; `queries` applies every operator to the
tables of a folder.
"""
