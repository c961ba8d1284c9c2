"""Text preprocessing operators for language model training.

Nothing else in the library depends on this package. Its operators take a DataFrame of documents
with a 64-bit ``doc_id`` and a ``text`` column. See :mod:`stridelake.llm.corpus` for edge cases.
"""
