"""Preparation of language-model training data: filters, de-duplication, scans, packing."""
