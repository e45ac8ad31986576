with attributed as (
    select
        s.*,
        c.customer_segment as loaded_segment,
        coalesce(f.customer_segment, c.customer_segment) as segment
    from shipments as s
    join customers as c using (customer_id)
    left join (from customer_feed where customer_segment is not null) as f
        on f.customer_id = s.customer_id and f.changed_at < s.shipment_date + 1
    where delivery_status != 'Cancelled'
    qualify row_number() over (partition by shipment_id order by changed_at desc, feed_id desc) = 1
)
select
    date_trunc('month', shipment_date)::date as ship_month,
    segment as customer_segment,
    count(*) as shipments,
    count(*) filter (segment != loaded_segment) as reassigned,
    sum(freight_revenue_inr)::decimal(22, 2) as total_revenue,
    sum(profit_inr)::decimal(22, 2) as total_profit
from attributed
group by all
