"""Column expressions shared by the operators: missing tokens, type patterns,
cell sizes, equality forms and column naming."""
