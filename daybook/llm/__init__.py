"""Preparing text corpora for model training: scoring, extraction, deduplication, masking, encoding."""
