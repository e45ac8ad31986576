with winners as (
    select * exclude (feed_id, changed_at, received_at)
    from shipment_feed
    anti join ${feed_quarantine} using (feed_id)
    qualify row_number() over (partition by shipment_id order by changed_at desc, feed_id desc) = 1
)
select *, if(shipment_id in (select shipment_id from shipments), 'updated', 'inserted') as action
from winners
union all
select *, 'kept' from shipments anti join winners using (shipment_id)
