"""LLM training data preparation: filtering, deduplication, decontamination, tokenization and sequence packing.

Nothing else in the library depends on this package. See README.md in this directory for usage.
"""
