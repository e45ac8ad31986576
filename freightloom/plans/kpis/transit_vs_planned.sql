select
    warehouse_name,
    round(100 * sum(planned_transit_days) / count(*)) / 100 + 0 as avg_planned_days,
    round(100 * sum(actual_transit_days) / count(*)) / 100 + 0 as avg_actual_days,
    round(100 * sum(actual_transit_days - planned_transit_days) / count(*)) / 100 + 0
        as avg_delay_days
from ${shipment_detail}
where delivery_status in ('Delivered', 'Delayed')
group by all
