"""Column helpers shared by the operators: rounding, exact sums, date ranges."""
