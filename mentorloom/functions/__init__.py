"""Column expressions and shared per-key aggregates."""
