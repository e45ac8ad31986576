with segments as (
    select
        customer_segment,
        sum(profit_inr) filter (delivery_status != 'Cancelled') as profit,
        nullif(sum(freight_revenue_inr) filter (delivery_status != 'Cancelled'), 0) as revenue,
        sum(profit_inr) / nullif(sum(freight_revenue_inr), 0) as blended_margin,
        avg(profit_margin_pct) filter (delivery_status != 'Cancelled') as mean_billed_margin_pct,
        avg(profit_margin_pct) filter (freight_revenue_inr > 0) as mean_paid_margin_pct
    from ${flat_file_export}
    group by all
)
select
    customer_segment,
    100 * profit / revenue as billed_margin_pct,
    round(100000 * profit / (100 * revenue)) / 10 + 0 as rounded_margin_pct,
    blended_margin, mean_billed_margin_pct, mean_paid_margin_pct
from segments
