"""Column expressions used across the operators: periods, money, names, messages."""
