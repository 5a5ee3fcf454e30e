"""Readers and writers for tables, topics, and payload and message formats."""
