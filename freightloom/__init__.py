"""Freightloom: load, validate, report on and model a shipment star schema with PySpark."""
