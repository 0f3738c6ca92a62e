"""Start and drain Structured Streaming queries, and deduplicate redelivered rows."""
