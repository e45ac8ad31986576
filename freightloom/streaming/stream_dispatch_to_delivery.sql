select distinct
    dispatch.feed_id as dispatch_feed_id,
    arrival.feed_id as arrival_feed_id,
    shipment_id,
    arrival.delivery_status,
    (epoch_us(arrival.changed_at) - epoch_us(dispatch.changed_at)) / 3600000000 as elapsed_hours
from shipment_feed as dispatch
join shipment_feed as arrival using (shipment_id)
where dispatch.delivery_status = 'In Transit'
    and arrival.delivery_status in ('Delivered', 'Delayed', 'Returned')
    and arrival.changed_at between dispatch.changed_at and dispatch.changed_at + interval 15 days
