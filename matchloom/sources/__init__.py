"""Schema definitions and readers for the feeds in the landing zone."""
