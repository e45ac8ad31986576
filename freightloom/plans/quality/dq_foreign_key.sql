with used as (
    select
        'warehouse_id' as column_name, warehouse_id::text as value,
        warehouse_id not in (select warehouse_id from warehouses) as is_missing
    from shipments
    union all
    select 'customer_id', customer_id::text, customer_id not in (select customer_id from customers)
    from shipments
    union all
    select 'shipment_date', shipment_date::text, shipment_date not in (select date from date_dim)
    from shipments
    union all
    select 'delivery_date', delivery_date::text, delivery_date not in (select date from date_dim)
    from shipments
)
select
    column_name,
    count(value) as checked_rows,
    count(value) filter (is_missing) as violations,
    count(distinct value) filter (is_missing) as missing_values
from unnest(['warehouse_id', 'customer_id', 'shipment_date', 'delivery_date']) as names(column_name)
left join used using (column_name)
group by all
