with recursive daily as (
    select warehouse_id, shipment_date as date, count(*) as shipments from shipments group by all
), smoothed as (
    select *, shipments::double as smoothed_volume
    from daily
    qualify date = min(date) over (partition by warehouse_id)
    union all
    select
        earlier.warehouse_id, earlier.date + 1, coalesce(daily.shipments, 0),
        0.2 * coalesce(daily.shipments, 0) + 0.8 * earlier.smoothed_volume
    from smoothed as earlier
    left join daily on daily.warehouse_id = earlier.warehouse_id and daily.date = earlier.date + 1
    where earlier.date < (select max(date) from daily)
)
from smoothed
