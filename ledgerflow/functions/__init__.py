"""Column expressions: JSON field reading, decimal text, times and fee maps."""
