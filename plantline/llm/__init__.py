"""Preparing text corpora for language-model training.

Each module holds one operator on a table of documents (or embeddings):
``quality``, ``repeats``, ``simhash``, ``mixing``, ``licenses``,
``language``, ``vectors``, ``tokens``, ``contamination``, ``packing``, ``search``,
``sharding`` and ``manifest``.
``queries`` applies each to the stored tables.
"""
