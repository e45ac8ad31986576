with sorted as (
    select
        warehouse_id,
        date_trunc('month', shipment_date)::date as ship_month,
        count(*) as shipments,
        list(actual_transit_days order by actual_transit_days) as days
    from shipments
    where delivery_status in ('Delivered', 'Delayed')
    group by all
)
select
    * exclude (days),
    days[(50 * shipments + 99) // 100] as p50_days,
    days[(90 * shipments + 99) // 100] as p90_days,
    days[(99 * shipments + 99) // 100] as p99_days,
    days[-1] as max_days
from sorted
