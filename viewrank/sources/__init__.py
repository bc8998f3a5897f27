"""Readers for file-backed topics, Kafka topics and the schema registry."""
