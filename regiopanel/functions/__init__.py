"""Column expressions used by the operators: cleaning, rates and rounding, text rendering, geometry checks."""
