"""Operators that prepare text and embeddings for training language models.

Text operators read the ``doc_id`` and ``text`` columns; vector operators read ``vec_id`` and
``embedding``. Other columns are ignored unless named in an argument, so they cannot cause name
collisions. Empty input produces an empty result. Nothing else in the library imports this package.
"""
