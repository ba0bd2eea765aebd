"""Column-level functions: strict casts, width checks, calendar parts, symbol cleaning, ordering."""
