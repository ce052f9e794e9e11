"""DataFrame-to-DataFrame operators: decoding, deduplication, offsets, windows, sessions, sketches."""
