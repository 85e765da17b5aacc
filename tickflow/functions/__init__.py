"""Column expressions: decoding, encoding and validation of ticks."""
