"""Corpus preparation for language-model training: scoring, filtering, deduplication, packing and sharding.

A documents table has an integer `doc_id` column and a `text` column. Unless an operator states otherwise:

- NULL text is treated as an empty string, and invalid UTF-8 bytes are replaced with U+FFFD;
- every row is a separate document, even if its `doc_id` is NULL or duplicated;
- texts are never truncated, regardless of length;
- other columns are never read, regardless of name, and filters pass them through unchanged;
- empty input produces an empty result with the usual schema.
"""
