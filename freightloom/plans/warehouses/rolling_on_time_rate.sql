with grid as (
    select warehouse_id, unnest((select list(date) from date_dim)) as date from warehouses
)
select
    grid.*,
    count(on_time_flag) as rated_shipments,
    count(*) filter (on_time_flag) as on_time_shipments,
    100 * on_time_shipments / nullif(rated_shipments, 0) as on_time_pct
from grid
left join shipments as s
    on s.warehouse_id = grid.warehouse_id and shipment_date between date - 27 and date
group by grid.warehouse_id, date
