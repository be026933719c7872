"""Column expressions: cleaning, exact rounding, derived metrics and response decoding."""
