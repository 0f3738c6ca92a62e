"""Readers for source tables, landed files, Kafka topics and documents."""
