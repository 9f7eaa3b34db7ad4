"""Jobs that chain operators and write their results."""
