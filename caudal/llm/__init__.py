"""LLM training data preparation: corpus filtering, deduplication, mixing, packing and search."""
