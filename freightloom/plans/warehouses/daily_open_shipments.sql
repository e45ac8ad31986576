with grid as (
    select warehouse_id, unnest((select list(date) from date_dim)) as date from warehouses
)
select
    grid.*,
    count(shipment_id) as open_shipments,
    coalesce(sum(shipment_value_inr), 0)::decimal(22, 2) as open_value
from grid
left join shipments as s
    on s.warehouse_id = grid.warehouse_id
    and shipment_date <= date
    and date < coalesce(delivery_date, if(delivery_status = 'In Transit', date 'infinity', null))
group by all
