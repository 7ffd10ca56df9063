"""Column expressions: null-safe arithmetic, aggregates and column name handling."""
