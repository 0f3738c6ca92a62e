"""The daily order pipeline, from encrypted source files to curated orders and business metrics."""
