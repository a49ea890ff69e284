"""Column expressions: text, number and date conversion, and exact money arithmetic."""
