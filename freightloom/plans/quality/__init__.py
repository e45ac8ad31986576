"""Data quality audits for the loaded star schema and incoming records."""
