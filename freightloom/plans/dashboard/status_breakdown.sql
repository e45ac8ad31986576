select ordinal, delivery_status, nullif(count(shipment_id), 0) as shipments
from (
    values (1, 'Delivered'), (2, 'Delayed'), (3, 'In Transit'), (4, 'Returned'), (5, 'Cancelled')
) as bars(ordinal, delivery_status)
left join ${flat_file_export} using (delivery_status)
group by all
