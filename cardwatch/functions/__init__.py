"""Column expressions and small DataFrame helpers built from Spark functions."""
