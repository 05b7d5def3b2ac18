"""Pipelines that build and refresh the warehouse: raw tables, staging views and marts."""
