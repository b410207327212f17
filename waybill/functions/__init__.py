"""Column expressions for strict JSON parsing, timestamps, monetary amounts and pay rules."""
