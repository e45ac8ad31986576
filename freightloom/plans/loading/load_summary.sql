select
    count(*) as shipments,
    100 * count(*) filter (on_time_flag) / nullif(count(on_time_flag), 0) as on_time_pct,
    coalesce(sum(freight_revenue_inr), 0)::decimal(22, 2) as total_revenue,
    coalesce(sum(profit_inr), 0)::decimal(22, 2) as total_profit,
    avg(profit_margin_pct) filter (freight_revenue_inr > 0) as avg_margin_pct
from shipments
