"""Column expressions shared by the operators: time parsing, number checks, JSON types, text."""
