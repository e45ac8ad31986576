with sums as (
    select
        count(*) as volume,
        nullif(count(on_time_flag), 0) as rated,
        count(*) filter (on_time_flag) as on_time,
        coalesce(sum(freight_revenue_inr) filter (delivery_status != 'Cancelled'), 0) as revenue,
        sum(profit_margin_pct) filter (delivery_status != 'Cancelled') as margins,
        count(*) filter (delivery_status != 'Cancelled') as billed
    from ${flat_file_export}
)
select 1 as position, 'Total Shipments' as title, volume::double as value,
    format('{:,}', volume) as label
from sums
union all
select 2, 'On-Time Delivery Rate', 100 * on_time / rated,
    round_even(1000 * on_time / rated, 0)::bigint * 0.1 || '%'
from sums
union all
select 3, 'Total Freight Revenue (INR)', revenue::double,
    round_even(revenue / 10000, 0)::bigint * 0.01 || 'M'
from sums
union all
select 4, 'Avg Profit Margin', margins / billed,
    round_even(100 * margins / (10 * billed), 0)::bigint * 0.1 || '%'
from sums
