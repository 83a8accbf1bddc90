"""Operators that prepare text corpora for language-model training.

Every operator takes and returns DataFrames, and works over whole tables and
whole texts.  :mod:`logweave.llm.jobs` applies them to landed tables.
"""
