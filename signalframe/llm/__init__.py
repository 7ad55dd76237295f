"""Corpus preparation for language-model training: filtering, deduplication, scoring, tokenization and sharding.

Operators take a DataFrame of documents with an integer ``doc_id`` and a string ``text``. Unless documented otherwise:

- Null text is treated as empty. Texts are never truncated, regardless of length.
- Every input row is a separate document, even if its ``doc_id`` is null or the row is a duplicate.
- Other columns pass through. An input column with the same name as an output column is overwritten.
- Empty input produces empty output.
"""
