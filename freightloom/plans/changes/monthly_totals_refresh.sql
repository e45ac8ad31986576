with versions as (
    from shipments
    union all by name
    from shipment_feed
    where columns([
        'shipment_id', 'shipment_date', 'warehouse_id',
        'delivery_status', 'freight_revenue_inr', 'profit_inr'
    ]) is not null
), latest as (
    from versions
    qualify 1 = row_number()
        over (partition by shipment_id order by changed_at desc nulls last, feed_id desc)
)
select
    date_trunc('month', shipment_date)::date as ship_month,
    warehouse_id,
    count(*) as shipments,
    sum(freight_revenue_inr)::decimal(22, 2) as total_revenue,
    sum(profit_inr)::decimal(22, 2) as total_profit
from latest
where delivery_status != 'Cancelled'
group by all
