select
    warehouse_name,
    count(*) as total_shipments,
    sum(freight_revenue_inr)::decimal(22, 2) as total_revenue,
    sum(profit_inr)::decimal(22, 2) as total_profit,
    round(100000 * total_profit / nullif(100 * total_revenue, 0)) / 10 + 0 as profit_margin_pct,
    round(1000 * count(*) filter (on_time_flag) / nullif(count(on_time_flag), 0)) / 10
        as on_time_pct
from ${shipment_detail}
where shipment_date between date '2026-01-01' and date '2026-03-31'
group by warehouse_name
