"""Sketches and samples for approximate queries that do not need an exact pass over the data."""
