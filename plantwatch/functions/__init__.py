"""Column expressions: decoding, formatting, flags and seeded noise."""
