"""Text preprocessing for language model training: filtering, deduplication, mixing and token output.

Operators take a DataFrame of documents with ``doc_id`` and ``text``. They read no other columns unless
documented, so extra columns never cause name collisions. Null text is treated as an empty string, text
is never truncated, and empty input produces an empty result.
"""
