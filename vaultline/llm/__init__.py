"""Operators for preparing language-model training data: filtering, deduplication,
sanitising, mixing and tokenising of text corpora, and vector search."""
