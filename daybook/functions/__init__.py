"""Column expressions: typing raw text and exact money arithmetic."""
