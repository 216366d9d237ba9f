"""Corpus preprocessing for language model training: filter, deduplicate, scan and tokenize.

Operators take a DataFrame with ``doc_id`` and ``text`` and ignore all other columns, regardless of
name. ``queries`` applies each operator to a folder of tables. Nothing else in the library depends
on this subpackage.
"""
