select
    dimension, member,
    count(*) as shipments,
    avg(planned_transit_days) as avg_planned_days,
    avg(actual_transit_days) as avg_actual_days,
    avg(profit_margin_pct) as avg_margin_pct,
    sum(shipment_value_inr)::decimal(22, 2) as total_value,
    sum(freight_revenue_inr)::decimal(22, 2) as total_revenue,
    sum(operational_cost_inr)::decimal(22, 2) as total_cost,
    sum(profit_inr)::decimal(22, 2) as total_profit,
    avg(on_time_flag::int) as on_time_rate,
    total_profit / nullif(total_revenue, 0) as blended_margin,
    count(*) filter (is_delayed) as delayed_shipments
from (select *, delivery_status = 'Delayed' as is_delayed from ${flat_file_export})
unpivot (member for dimension in (
    warehouse_name, warehouse_region, state,
    customer_name, customer_segment, customer_region, delivery_status
))
group by dimension, member
