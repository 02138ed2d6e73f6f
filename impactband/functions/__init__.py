"""Column expressions for citation windows, tokenization, band labels and seeded random values."""
