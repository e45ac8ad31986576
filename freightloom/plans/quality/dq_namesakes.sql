with named as (
    select 'warehouses' as table_name, warehouse_id as id, warehouse_name as name from warehouses
    union all
    select 'customers', customer_id, customer_name from customers
)
select
    table_name, lower(trim(nfc_normalize(name), ' ')) as plain_name, id, name,
    count(*) over alike as namesakes,
    count(distinct name) over alike as spellings
from named
window alike as (partition by table_name, plain_name)
qualify namesakes > 1
