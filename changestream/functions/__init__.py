"""Column expressions used by the operators: envelope parsing, JSON building, UTC time helpers."""
