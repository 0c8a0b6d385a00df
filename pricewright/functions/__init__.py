"""Column expressions for the pricing domain, composed from built-in Spark functions."""
