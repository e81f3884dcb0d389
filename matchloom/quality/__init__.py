"""Data quality assertions on the models and audits of the landed feeds."""
