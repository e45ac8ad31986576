select
    customer_id,
    date_trunc('month', shipment_date)::date as ship_month,
    sum(freight_revenue_inr)::decimal(22, 2) as total_revenue,
    sum(profit_inr)::decimal(22, 2) as total_profit,
    lag(ship_month) over months as previous_month,
    (total_revenue - lag(total_revenue) over months)::decimal(22, 2) as revenue_change,
    round(100000 * revenue_change / nullif(100 * lag(total_revenue) over months, 0)) / 10 + 0
        as growth_pct
from shipments
where delivery_status != 'Cancelled'
group by customer_id, ship_month
window months as (partition by customer_id order by ship_month)
