"""Supplier invoice pipelines: document ingestion, field extraction and contract variance analysis."""
