"""Column expressions: attribute parsing, money, times and session ids."""
