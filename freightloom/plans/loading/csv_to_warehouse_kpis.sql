with accepted as (from ${load_verdicts} where reason is null)
select
    w.field['warehouse_name'] as warehouse_name,
    count(*) as total_shipments,
    sum(s.field['freight_revenue_inr']::decimal(12, 2))::decimal(22, 2) as total_revenue,
    sum(s.field['profit_inr']::decimal(12, 2))::decimal(22, 2) as total_profit,
    round(100000 * total_profit / nullif(100 * total_revenue, 0)) / 10 + 0 as profit_margin_pct,
    round(1000 * sum(s.field['on_time_flag']::int) / count(s.field['on_time_flag'])) / 10
        as on_time_pct
from accepted as s
join accepted as w on s.field['warehouse_id']::bigint = w.field['warehouse_id']::bigint
where s.target = 'shipments' and w.target = 'warehouses'
group by warehouse_name
