select
    date_trunc('hour', changed_at) as hour_start,
    delivery_status,
    count(*) as messages,
    count(*) filter (received_at > changed_at + interval 1 hour) as late_messages
from (select distinct * from shipment_feed)
where delivery_status is not null
group by all
