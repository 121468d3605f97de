"""Operators that prepare text corpora for language-model training.

Each module holds one operator over a table of documents (``doc_id``,
``text``, ``lang``, ``source``; other columns are ignored or passed through).
``queries`` has the ready-made ``(spark, folder)`` jobs over stored tables.
Nothing else in the library imports this package.
"""
