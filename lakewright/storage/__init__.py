"""Parquet tables with atomic writes, and their storage layout in the lake."""
