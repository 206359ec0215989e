"""Column expressions for numeric values, time arithmetic, deterministic random sampling and vectors."""
