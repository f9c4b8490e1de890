"""Column expressions: date decoding, tenure, encodings and caps."""
