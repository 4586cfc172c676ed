"""Column expressions for feed timestamps, UTC date arithmetic and strict JSON parsing."""
