with dispatches as (
    select
        shipment_id, warehouse_id, changed_at + to_days(ceil(planned_transit_days)::int) as deadline
    from shipment_feed
    where shipment_id is not null
        and delivery_status = 'In Transit'
        and planned_transit_days is not null
    qualify row_number() over (partition by shipment_id order by changed_at, feed_id) = 1
), closings as (
    select shipment_id, min(changed_at) as closed_at
    from shipment_feed
    where delivery_status in ('Delivered', 'Delayed', 'Returned', 'Cancelled')
    group by all
)
select *
from dispatches
left join closings using (shipment_id)
where deadline < (select max(changed_at) from shipment_feed)
    and (closed_at is null or closed_at > deadline)
