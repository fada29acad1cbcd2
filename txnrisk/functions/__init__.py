"""Column expressions and Arrow conversions shared by the operators."""
