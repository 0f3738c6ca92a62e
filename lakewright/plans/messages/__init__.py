"""Change data capture (CDC) from broker topics: landing, multiplexing and merging into target tables."""
