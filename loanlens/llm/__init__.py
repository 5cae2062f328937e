"""Operators for preparing language-model training data: cleaning, deduplicating,
mixing, tokenising and searching large collections of documents and vectors."""
