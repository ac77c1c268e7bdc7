"""Column expressions for time windows, toll calculation and packed sort keys."""
