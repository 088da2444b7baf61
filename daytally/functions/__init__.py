"""Column expressions: exact arithmetic, variances, dates, display labels and text parsing."""
