"""Column expressions: billing, serial codes, contact patterns and validation rules."""
