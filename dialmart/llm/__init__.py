"""Corpus preparation for language model training: extraction, filtering, mixing and tokenization.

No other part of the library imports this package. `queries` applies each operator to full tables.
"""
