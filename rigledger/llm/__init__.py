"""Preparation of text corpora for training language models.

Each module holds one operator over a table of documents (``doc_id``, ``text``
and any further columns); ``queries`` applies them to stored tables.
"""
