"""Batch ETL jobs that are safe to rerun after an interruption."""
