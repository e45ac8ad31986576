with profits as (
    select
        customer_id,
        coalesce(sum(profit_inr) filter (delivery_status != 'Cancelled'), 0)::decimal(22, 2)
            as total_profit
    from customers
    left join shipments using (customer_id)
    group by all
)
select
    *,
    rank() over best_first as rnk,
    (sum(total_profit) over best_first)::decimal(22, 2) as cumulative_profit,
    100 * cumulative_profit / nullif(sum(total_profit) over (), 0) as cumulative_pct
from profits
window best_first as (order by total_profit desc)
