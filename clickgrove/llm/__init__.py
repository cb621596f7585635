"""Text corpus preparation for language-model training: filtering, deduplication, privacy, scoring and search.

Document operators take a DataFrame with ``doc_id`` and ``text``. Unless documented otherwise, they preserve all
input rows and columns and add their output columns, overwriting any with the same name. IDs may be null or
duplicated: documents are keyed by ``(doc_id, text)``, and rows with the same key get the same results.
"""
