"""Prepare a text corpus for training language models: filter, deduplicate, sanitise, score, tokenise and pack.

Text operators take a DataFrame with ``doc_id`` and ``text`` columns; vector operators take one with ``vec_id`` and
``embedding``. ``jobs`` applies each operator to the tables in a data directory. The shop jobs do not use this package.
"""
