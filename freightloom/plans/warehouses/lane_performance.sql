select
    warehouse_region, customer_region,
    count(*) as shipments,
    100 * count(*) / sum(count(*)) over (partition by warehouse_region) as origin_share_pct,
    100 * count(*) filter (on_time_flag) / nullif(count(on_time_flag), 0) as on_time_pct,
    avg(actual_transit_days - planned_transit_days)
        filter (delivery_status in ('Delivered', 'Delayed')) as avg_delay_days,
    100 * sum(profit_inr) filter (delivery_status != 'Cancelled')
        / nullif(sum(freight_revenue_inr) filter (delivery_status != 'Cancelled'), 0) as margin_pct
from ${flat_file_export}
group by warehouse_region, customer_region
