with steps as (
    select
        shipment_id,
        delivery_status as from_status,
        lead(delivery_status) over versions as to_status,
        epoch_us(lead(changed_at) over versions) - epoch_us(changed_at) as microseconds
    from (select distinct * from shipment_feed)
    where shipment_id is not null and delivery_status is not null
    window versions as (partition by shipment_id order by changed_at, feed_id)
)
select
    from_status, to_status,
    count(*) as transitions,
    count(distinct shipment_id) as shipments,
    avg(microseconds) / 3600000000 as avg_hours
from steps
where to_status is not null
group by all
