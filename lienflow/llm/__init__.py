"""Preparing training text for language models: cleaning, deduplication, scans, token counts, packing.

Each module holds one operator over a DataFrame of documents (``doc_id``, ``text``) and a function
of (spark, folder) that applies it to the whole ``documents`` table of that folder.
"""
