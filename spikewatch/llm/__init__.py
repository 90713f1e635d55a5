"""Operators that prepare text corpora for language-model training.

Each module holds one operator over a table of documents (``doc_id``, ``text``, ...) or of
web pages. ``queries`` applies them to a folder of tables with production settings. Nothing
else in the library depends on this package.
"""
