"""Column expressions for parsing and normalising credits, records and names."""
