"""Column expressions for money, dates, text, JSON specs and deterministic random values."""
