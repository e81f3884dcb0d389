"""Spark pipelines that turn raw football provider feeds into marts, audits and analyses."""
