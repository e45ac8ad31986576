with placed as (
    select
        *,
        time_bucket(interval 6 hours, changed_at) - to_hours(unnest([0, 6, 12, 18])) as period_start
    from (select distinct * from shipment_feed)
    where warehouse_id is not null and delivery_status in ('Delivered', 'Delayed')
)
select
    warehouse_id, period_start,
    count(*) as deliveries,
    count(*) filter (delivery_status = 'Delayed') as delayed,
    100 * delayed / deliveries as delayed_pct
from placed
group by warehouse_id, period_start
