"""LLM training data preparation: filtering, deduplication, formatting and packing."""
