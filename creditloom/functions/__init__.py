"""Column expressions for amounts, timestamps, JSON strings, numbers and score ranges."""
