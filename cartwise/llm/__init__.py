"""Preparation of text corpora for language-model training.

Filters, near-duplicate detection, personal-data removal, web archives, text
extraction and sequence packing over the tables ``documents`` (doc_id, text,
lang, source, n_chars), ``pages`` (page_id, url, html), ``embeddings`` (vec_id,
embedding, label), ``benchmark`` (item_id, text) and ``labels`` (doc_id,
quality, toxic).  Each module holds one operator on DataFrames and a function
of ``(spark, folder)`` that applies it to a folder of ``<table>.parquet``.
"""
