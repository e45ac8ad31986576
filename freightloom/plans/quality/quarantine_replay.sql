with arrivals as (
    select customer_id, min(received_at) as arrived_at
    from customer_feed
    where length(customer_name) <= 100
        and length(region) <= 50
        and customer_segment in ('Retail', 'E-commerce', 'Wholesale', 'Enterprise')
    group by customer_id
)
select distinct
    feed_id, shipment_feed.shipment_id, customer_id,
    case
        when failed_rules != ['unknown_customer'] then 'rejected'
        when arrived_at is null then 'waiting'
        else 'released'
    end as outcome,
    if(outcome = 'released', greatest(received_at, arrived_at), null) as released_at
from shipment_feed
join ${feed_quarantine} using (feed_id)
left join arrivals using (customer_id)
