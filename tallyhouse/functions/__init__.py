"""Column expressions for strict JSON parsing, type casts, timestamp arithmetic and pay rules."""
