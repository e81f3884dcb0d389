"""Transformations from feed rows to raw, staging, intermediate and mart tables."""
