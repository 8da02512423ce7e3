"""Operators that turn a raw corpus into training data for language models.

=====================  ==========================================================
``jaccard``            near-duplicate documents via an exact word-shingle join
``mixing``             source resampling to target weights
``embedding_dedup``    near-duplicate vectors via an exact range join
``secret_scan``        credential detection using rules and learned formats
``packing``            document packing into fixed-length sequences
``repeats``            passage-level deduplication
``tokens``             token counts and token ids
``language``           language identification
``simhash``            fingerprinting and similarity search
``warc``, ``revisits`` crawl archives and resolution of "not modified" records
=====================  ==========================================================

Documents are rows with an integer ``doc_id`` and a ``text`` column. Nothing else in the library depends
on this package.
"""
