-- Every column of the star. The size is a length, a number of bits or a precision.
select * from (values
    ('warehouses', 'warehouse_id', 'integer', 64, null),
    ('warehouses', 'warehouse_name', 'text', 100, null),
    ('warehouses', 'region', 'text', 50, null),
    ('warehouses', 'state', 'text', 50, null),
    ('customers', 'customer_id', 'integer', 64, null),
    ('customers', 'customer_name', 'text', 100, null),
    ('customers', 'customer_segment', 'text', 50, null),
    ('customers', 'region', 'text', 50, null),
    ('date_dim', 'date', 'date', null, null),
    ('date_dim', 'year', 'integer', 32, null),
    ('date_dim', 'month', 'integer', 32, null),
    ('date_dim', 'month_name', 'text', 20, null),
    ('date_dim', 'quarter', 'integer', 32, null),
    ('date_dim', 'day_of_week', 'text', 20, null),
    ('shipments', 'shipment_id', 'integer', 64, null),
    ('shipments', 'shipment_date', 'date', null, null),
    ('shipments', 'delivery_date', 'date', null, null),
    ('shipments', 'warehouse_id', 'integer', 64, null),
    ('shipments', 'customer_id', 'integer', 64, null),
    ('shipments', 'planned_transit_days', 'decimal', 5, 1),
    ('shipments', 'actual_transit_days', 'decimal', 5, 1),
    ('shipments', 'delivery_status', 'text', 20, null),
    ('shipments', 'shipment_value_inr', 'decimal', 12, 2),
    ('shipments', 'freight_revenue_inr', 'decimal', 12, 2),
    ('shipments', 'operational_cost_inr', 'decimal', 12, 2),
    ('shipments', 'profit_inr', 'decimal', 12, 2),
    ('shipments', 'profit_margin_pct', 'decimal', 5, 2),
    ('shipments', 'on_time_flag', 'flag', null, null)
) as declared(target, column_name, kind, size, scale)
