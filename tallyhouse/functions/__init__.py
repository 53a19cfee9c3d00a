"""Column expressions for money, dates, text and deterministic random values."""
