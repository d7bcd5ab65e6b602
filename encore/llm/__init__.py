"""Text corpus preprocessing for language model training: scoring, filtering, deduplication and tokenization.

Every operator takes a DataFrame with an integer ``doc_id`` and a string ``text``. Null text is treated
as empty. Operators that add columns overwrite existing columns of the same name and preserve the rest.
"""
