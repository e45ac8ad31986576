with habits as (
    select
        customer_id,
        ((select max(shipment_date) from shipments) - max(shipment_date))::int as recency_days,
        count(*) as shipments,
        sum(freight_revenue_inr)::decimal(22, 2) as total_revenue
    from shipments
    semi join customers using (customer_id)
    where delivery_status != 'Cancelled'
    group by customer_id
)
select
    *,
    (1 + 5 * (rank() over (order by recency_days desc) - 1) // count(*) over ())::int
        as recency_score,
    (1 + 5 * (rank() over (order by shipments) - 1) // count(*) over ())::int as frequency_score,
    (1 + 5 * (rank() over (order by total_revenue) - 1) // count(*) over ())::int as revenue_score
from habits
