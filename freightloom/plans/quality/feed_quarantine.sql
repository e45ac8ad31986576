with judged as (
    select distinct
        feed_id, shipment_id,
        case
            when delivery_date is null then delivery_status not in ('In Transit', 'Cancelled')
            else delivery_status not in ('Delivered', 'Delayed', 'Returned')
        end as delivery_date_logic,
        feed_id not in (
            select feed_id from shipment_feed
            where columns(* exclude (delivery_date, on_time_flag)) is not null
        ) as not_null,
        delivery_status not in ('Delivered', 'Delayed', 'In Transit', 'Returned', 'Cancelled')
            as status_domain,
        customer_id is not null and customer_id not in (select customer_id from customers)
            as unknown_customer,
        shipment_date is not null and shipment_date not in (select date from date_dim)
            or delivery_date is not null and delivery_date not in (select date from date_dim)
            as unknown_date,
        warehouse_id is not null and warehouse_id not in (select warehouse_id from warehouses)
            as unknown_warehouse,
        least(shipment_value_inr, freight_revenue_inr, operational_cost_inr) < 0
            or actual_transit_days < 0
            or planned_transit_days <= 0
            as value_range
    from shipment_feed
)
select feed_id, shipment_id, list(rule order by rule) as failed_rules
from judged unpivot (is_broken for rule in (columns(* exclude (feed_id, shipment_id))))
where is_broken
group by all
