"""Column expressions for text, nested arrays, publication dates and citation fields."""
