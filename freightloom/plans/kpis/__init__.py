"""KPI reports built on the shipment detail view, and the job that publishes them."""
