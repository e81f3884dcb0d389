"""Analyses built on the data models, focused on what distinguishes winning teams."""
