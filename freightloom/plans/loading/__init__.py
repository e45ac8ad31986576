"""Star schema ingestion and export: data preparation, bulk load, export and storage layout."""
