"""Column expressions: string parsing, time arithmetic, calendar labels and rounding."""
