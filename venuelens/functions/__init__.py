"""Column-level functions: text, numbers and dates, all as built-in expressions."""
