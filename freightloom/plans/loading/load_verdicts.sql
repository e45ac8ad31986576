-- One row for each data line, with the reason why the load rejects it; null if it is accepted.
with checked as materialized ${line_faults},
known as (
    select target || ' ' || key as entry from checked where own_fault is null
), linked as (
    select
        *,
        case
            when own_fault is not null or target != 'shipments' then own_fault
            when 'warehouses ' || field['warehouse_id']::bigint not in (from known)
                or 'customers ' || field['customer_id']::bigint not in (from known)
                or 'date_dim ' || field['shipment_date'] not in (from known)
                or 'date_dim ' || field['delivery_date'] not in (from known)
                then 'foreign_key'
        end as fault
    from checked
)
select
    target, file_name, line_no, line, field,
    coalesce(fault, if(row_number() over same_key > 1, 'duplicate_key', null)) as reason
from linked
window same_key as (partition by target, key, fault order by file_name, line_no)
