"""Text corpus preparation for language-model training: filtering, deduplication, redaction, mixing and packing."""
