with latest as (
    from shipment_feed
    where shipment_id is not null and warehouse_id is not null and delivery_status is not null
    qualify row_number() over (partition by shipment_id order by changed_at desc, feed_id desc) = 1
)
select
    warehouse_id,
    count(*) as shipments,
    count(*) filter (delivery_status = 'In Transit') as in_transit,
    coalesce(sum(freight_revenue_inr) filter (delivery_status != 'Cancelled'), 0)::decimal(22, 2)
        as total_revenue,
    coalesce(sum(profit_inr) filter (delivery_status != 'Cancelled'), 0)::decimal(22, 2)
        as total_profit,
    round(1000 * count(*) filter (on_time_flag) / nullif(count(on_time_flag), 0)) / 10
        as on_time_pct
from latest
group by all
