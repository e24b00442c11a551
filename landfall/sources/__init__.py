"""Schemas and batch and streaming readers for the raw data sources."""
