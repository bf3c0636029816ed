"""Column expressions for numbers, timestamps, JSON messages and display formatting."""
