select
    shipment_id, delivery_status, warehouse_id, delivery_date, changed_at,
    count(*) over shipment as versions,
    min(changed_at) over shipment as first_changed_at
from (select distinct * from shipment_feed)
where shipment_id is not null and delivery_status is not null
window shipment as (partition by shipment_id)
qualify row_number() over (partition by shipment_id order by changed_at desc, feed_id desc) = 1
