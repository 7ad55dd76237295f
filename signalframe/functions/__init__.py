"""Column expressions for numeric values, text fields and trading metrics."""
