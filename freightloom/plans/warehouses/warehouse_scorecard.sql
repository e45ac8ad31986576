select
    warehouse_id, warehouse_name, region,
    count(shipment_id) as shipments,
    count(distinct customer_id) as active_customers,
    100 * count(*) filter (on_time_flag) / nullif(count(on_time_flag), 0) as on_time_pct,
    coalesce(sum(freight_revenue_inr) filter (delivery_status != 'Cancelled'), 0)::decimal(22, 2)
        as total_revenue,
    coalesce(sum(profit_inr) filter (delivery_status != 'Cancelled'), 0)::decimal(22, 2)
        as total_profit,
    100 * total_profit / nullif(total_revenue, 0) as margin_pct,
    avg(actual_transit_days - planned_transit_days)
        filter (delivery_status in ('Delivered', 'Delayed')) as avg_delay_days,
    rank() over (partition by region order by total_profit desc) as region_rank
from warehouses
left join shipments using (warehouse_id)
group by warehouse_id, warehouse_name, region
