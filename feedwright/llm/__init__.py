"""Preparation of language-model training data: scoring, filtering, matching, packing and sharding of documents."""
