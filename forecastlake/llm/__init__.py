"""Prepare a text corpus for training language models: filter, deduplicate, encode and shard it.

Operators take a DataFrame with an integer ``doc_id`` column and a ``text`` column.
"""
