"""Column-level functions: Avro schema mapping, payload codec, text rules."""
