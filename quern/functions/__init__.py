"""Column expressions and the small per-value helpers that tasks call."""
