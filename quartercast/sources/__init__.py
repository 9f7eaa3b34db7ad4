"""Readers and writers for input tables, CSV files and tables that are updated in place."""
