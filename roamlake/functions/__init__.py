"""Column expressions for distances, UTC calendar arithmetic and strict text parsing."""
