select
    strftime(shipment_date, '%Y-%m') as ship_month,
    warehouse_region, customer_segment, delivery_status,
    count(*) as shipments,
    count(distinct customer_id) as active_customers,
    sum(freight_revenue_inr)::decimal(22, 2) as total_revenue,
    sum(profit_inr)::decimal(22, 2) as total_profit,
    100 * count(*) filter (on_time_flag) / nullif(count(on_time_flag), 0) as on_time_pct
from ${flat_file_export}
group by cube (ship_month, warehouse_region, customer_segment, delivery_status)
having count(*) > 0
