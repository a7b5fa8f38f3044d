"""Preparing text for model training: deduplication, filters, mixing, packing and sharding."""
