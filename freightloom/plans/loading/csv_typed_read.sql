select
    file_name, line_no, outcome,
    field['shipment_id']::bigint as shipment_id,
    field['shipment_date']::date as shipment_date,
    field['delivery_date']::date as delivery_date,
    field['warehouse_id']::bigint as warehouse_id,
    field['customer_id']::bigint as customer_id,
    field['planned_transit_days']::decimal(5, 1) as planned_transit_days,
    field['actual_transit_days']::decimal(5, 1) as actual_transit_days,
    field['delivery_status'] as delivery_status,
    field['shipment_value_inr']::decimal(12, 2) as shipment_value_inr,
    field['freight_revenue_inr']::decimal(12, 2) as freight_revenue_inr,
    field['operational_cost_inr']::decimal(12, 2) as operational_cost_inr,
    field['profit_inr']::decimal(12, 2) as profit_inr,
    field['profit_margin_pct']::decimal(5, 2) as profit_margin_pct,
    field['on_time_flag'] = '1' as on_time_flag
from ${csv_records}
where target = 'shipments'
