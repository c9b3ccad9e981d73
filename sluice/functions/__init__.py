"""Column expressions shared by the operators: log grammar, post tokens, time helpers."""
