"""Column expressions for cell parsing, CSV parsing, quarter arithmetic and error metrics."""
