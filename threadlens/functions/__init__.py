"""Column expressions shared by the operators: rounding, clipping, p-values, JSON fields."""
