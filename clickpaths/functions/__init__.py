"""Column expressions for typing, decoding, encoding and labelling clicks and paths."""
