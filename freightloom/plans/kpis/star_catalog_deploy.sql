with objects (object_name, kind, row_count, shipments, revenue) as (
    select 'shipments', 'table', count(*), count(*), sum(freight_revenue_inr) from shipments
    union all
    select 'shipment_detail', 'view', count(*), count(*), sum(freight_revenue_inr)
    from ${shipment_detail}
    union all
    select
        'warehouse_period_summary', 'procedure', count(*), sum(total_shipments), sum(total_revenue)
    from ${warehouse_period_summary}
    union all
    select 'delivery_status_summary', 'procedure', count(*), sum(shipment_count), sum(total_revenue)
    from ${delivery_status_summary}
    where request = 'all'
)
select
    object_name, kind, row_count,
    coalesce(shipments, 0)::bigint as shipments,
    coalesce(revenue, 0)::decimal(22, 2) as total_revenue
from objects
union all select 'warehouses', 'table', count(*), null, null from warehouses
union all select 'customers', 'table', count(*), null, null from customers
union all select 'date_dim', 'table', count(*), null, null from date_dim
