"""Dashboard datasets, all computed from the flat shipment table."""
