"""LLM training data preparation: filter, deduplicate, mix, encode and archive.

Documents are rows with an integer `doc_id` and a `text` column. Ids may be null or duplicated.
Nothing else in the library depends on this package.
"""
