"""Operators that prepare text and embeddings for training language models.

A document table has an integer ``doc_id`` column and a string ``text`` column. Other columns never
affect results, regardless of their names. When an operator adds columns to its input, each new
column replaces any input column of the same name.
"""
