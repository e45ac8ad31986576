with everything as (
    select
        warehouse_name, warehouse_region, delivery_status,
        count(*) as shipment_count, sum(freight_revenue_inr)::decimal(22, 2) as total_revenue
    from ${shipment_detail}
    group by all
)
select 'all' as request, * from everything
union all
select 'warehouse', * from everything where warehouse_name = 'Velmora Hub'
union all
select 'region', * from everything where warehouse_region = 'South'
union all
select 'both', * from everything where warehouse_name = 'Velmora Hub' and warehouse_region = 'South'
