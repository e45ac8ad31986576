"""Readers and writers for input tables, CSV files, published outputs and intermediate results."""
