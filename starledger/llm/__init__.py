"""Preparation of training text: packing, sharding, mixing, scoring, deduplication, redaction and vector search."""
