with recent as (from shipments qualify max(shipment_date) over () - shipment_date <= 30)
select
    customer_id,
    printf('Customer_%03d', customer_id) as customer_label,
    count(shipment_id) as recent_shipments,
    coalesce(sum(freight_revenue_inr), 0)::decimal(22, 2) as recent_revenue,
    format('INR {:,}', round_even(recent_revenue, 0)::bigint) as revenue_label
from customers
left join recent using (customer_id)
group by customer_id
