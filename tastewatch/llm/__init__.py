"""Text preprocessing for language models: extraction, filtering, deduplication, packing, token files and search.

Nothing else in the library imports this package. Its operators take documents with the columns ``doc_id`` and
``text``; see :mod:`tastewatch.llm.documents` for how they handle edge cases such as nulls and duplicates.
"""
