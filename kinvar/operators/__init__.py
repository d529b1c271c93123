"""Reusable DataFrame transformations: deduplication, ordinals, GADO percentiles, genotypes, pairs."""
