"""Operators that prepare text and embeddings for training language models.

Documents are rows with an integer ``doc_id`` and a ``text``; embeddings have an integer ``vec_id`` and an
``embedding``. Other columns may have any names: an operator reads only the columns that it documents.

Row-wise operators return one result per row, regardless of its id. Operators that compare rows use the id as
the key: rows with the same id are treated as a single row, and a row with a null id never matches another
row.
"""
