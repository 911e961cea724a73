"""Text corpus preparation for language model training: selection, deduplication, scans, mixing and tokenisation.

Operators take a DataFrame with an integer ``doc_id`` column and a ``text`` column. Reporting operators return
``doc_id`` plus their own output columns; filtering and rewriting operators return exactly the input columns.
Additional input columns can therefore have any name. Nothing else in the library imports this package.
"""
