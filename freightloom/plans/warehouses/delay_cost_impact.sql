with totals as (
    select
        warehouse_id, delivery_status,
        count(*) as shipments,
        sum(freight_revenue_inr)::decimal(22, 2) as total_revenue,
        sum(operational_cost_inr)::decimal(22, 2) as total_cost
    from shipments
    where freight_revenue_inr > 0
    group by all
), normal as (
    select warehouse_id, total_cost / total_revenue as normal_cost_ratio
    from totals
    where delivery_status = 'Delivered'
)
select *, total_cost - total_revenue * normal_cost_ratio as excess_cost
from totals
left join normal using (warehouse_id)
where delivery_status in ('Delayed', 'Returned')
