"""Operators for preparing language-model training data.

Extraction, filtering, near-duplicate detection, mixing and packing over tables
of documents, web pages and embeddings.  Nothing else in the library imports
this subpackage.
"""
