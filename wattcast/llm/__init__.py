"""Operators for preparing language-model training text.

Each module holds one operator over a table of documents: quality rules,
toxicity, near-duplicate joins, secret scans, licence scans, tokenisation,
language-model scoring, fingerprints and packing. ``jobs`` runs them over a
folder of tables.
"""
