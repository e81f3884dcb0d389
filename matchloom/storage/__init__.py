"""Bronze, raw, model and serving tables, with their load, sync and export operations."""
