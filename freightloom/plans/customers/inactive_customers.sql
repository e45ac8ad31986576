with last_seen as (
    select customer_id, max(shipment_date) as latest, max(latest) over () as today
    from shipments
    group by customer_id
)
select customer_name, customer_segment
from customers
anti join (from last_seen where today - latest <= 30) using (customer_id)
