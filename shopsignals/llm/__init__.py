"""Text preprocessing for language model training: extraction, filtering, deduplication and mixing.

Operators take DataFrames of documents (``doc_id``, ``text``) or pages (``page_id``, ``url``,
``html``). Nothing else in the library depends on this package.
"""
