select
    customer_segment,
    sum(freight_revenue_inr)::decimal(22, 2) as total_revenue,
    sum(profit_inr)::decimal(22, 2) as total_profit,
    round(100000 * total_profit / nullif(100 * total_revenue, 0)) / 10 + 0 as profit_margin_pct
from ${shipment_detail}
where delivery_status != 'Cancelled'
group by customer_segment
