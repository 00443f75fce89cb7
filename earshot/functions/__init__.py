"""Column expressions for text, word boundaries, time arithmetic and typed JSON fields."""
