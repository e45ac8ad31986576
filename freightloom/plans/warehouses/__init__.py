"""Warehouse and lane performance: on-time delivery, workload and cost."""
