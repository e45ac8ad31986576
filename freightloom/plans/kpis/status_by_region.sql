select
    warehouse_region,
    count(*) filter (delivery_status = 'Delivered') as delivered,
    count(*) filter (delivery_status = 'Delayed') as delayed,
    count(*) filter (delivery_status = 'In Transit') as in_transit,
    count(*) filter (delivery_status = 'Cancelled') as cancelled,
    count(*) filter (delivery_status = 'Returned') as returned,
    count(*) as total
from ${shipment_detail}
group by all
