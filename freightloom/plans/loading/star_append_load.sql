with checked as materialized ${line_faults},
kept (target, key, revenue) as (
    select 'shipments', shipment_id::text, freight_revenue_inr from shipments
    union all select 'warehouses', warehouse_id::text, null from warehouses
    union all select 'customers', customer_id::text, null from customers
    union all select 'date_dim', date::text, null from date_dim
), known as (
    select target || ' ' || key as entry from checked where own_fault is null
    union all select target || ' ' || key from kept
), linked as (
    select
        *,
        case
            when own_fault is not null then own_fault
            when target = 'shipments' and (
                'warehouses ' || field['warehouse_id']::bigint not in (from known)
                or 'customers ' || field['customer_id']::bigint not in (from known)
                or 'date_dim ' || field['shipment_date'] not in (from known)
                or 'date_dim ' || field['delivery_date'] not in (from known)
            ) then 'foreign_key'
            when (target, key) in (select target, key from kept) then 'duplicate_key'
        end as fault
    from checked
), outcomes as (
    select
        target, file_name,
        coalesce(fault, if(row_number() over same_key > 1, 'duplicate_key', 'appended')) as verdict,
        if(verdict = 'appended', field['freight_revenue_inr'], null)::decimal(12, 2) as revenue
    from linked
    window same_key as (partition by target, key, fault order by file_name, line_no)
    union all
    select target, null, 'kept', revenue from kept
)
select
    target, file_name, verdict as outcome,
    count(*) as row_count, sum(revenue)::decimal(22, 2) as total_revenue
from outcomes
group by all
