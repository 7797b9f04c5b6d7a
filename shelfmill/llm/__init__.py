"""Text corpus preparation for LLM training: filtering, deduplication, tokenization and sequence packing.

Nothing else in the library imports this subpackage.
"""
