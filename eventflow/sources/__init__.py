"""Readers and writers for tables, message topics, the schema registry and generated events."""
