"""Prepare a text corpus for language model training: filter, deduplicate, tokenize and pack.

The operators take DataFrames with ``doc_id`` and ``text`` columns and treat null text as empty.
``queries`` applies each operator to a directory of tables. Nothing else in the library depends on
this package.
"""
