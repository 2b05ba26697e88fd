"""Column expressions: missing values, business rules and labels."""
