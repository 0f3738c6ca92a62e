"""Lakehouse jobs in plain PySpark: ingestion, change data capture, data quality, geospatial and cost analytics."""

__version__ = "0.1.0"
