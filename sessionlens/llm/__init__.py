"""Preparing text collections for model training: filters, deduplication, mixing and sharding."""
