"""Column expressions for business rules on numbers, money, text, timestamps and requests."""
