with incoming as (
    select 'bookings' as table_name, shipment_id as key, key in (select shipment_id from shipments)
        as is_loaded
    from bookings
    union all
    select 'shipment_feed', shipment_id, shipment_id in (select shipment_id from shipments)
    from shipment_feed
    union all
    select 'customer_feed', customer_id, customer_id in (select customer_id from customers)
    from customer_feed
), counted as (
    select *, count(*) over (partition by table_name, key) as copies from incoming
)
select
    table_name,
    count(copies) as checked_rows,
    count(copies) - count(key) as null_keys,
    count(distinct key) filter (copies > 1) as repeated_keys,
    count(key) - count(distinct key) as surplus_rows,
    count(distinct key) filter (is_loaded) as loaded_keys
from (values ('bookings'), ('shipment_feed'), ('customer_feed')) as sources(table_name)
left join counted using (table_name)
group by all
