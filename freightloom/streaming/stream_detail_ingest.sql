select distinct
    feed_id, changed_at, shipment_id, delivery_status,
    warehouse_name, warehouses.region as warehouse_region, customer_name, customer_segment,
    freight_revenue_inr, profit_inr
from shipment_feed
join warehouses using (warehouse_id)
join customers using (customer_id)
where shipment_id is not null
    and delivery_status in ('Delivered', 'Delayed', 'In Transit', 'Returned', 'Cancelled')
