"""Operators that prepare text for training language models.

Each module holds one operator: document fingerprints, sequence packing,
benchmark decontamination, a quality classifier, secret scans, URL filters, WARC
archives, main-text extraction, chat formatting, near-duplicate detection, a filter audit,
a comparison of sources and byte-pair encoding.
``queries`` applies them to whole tables.
"""
