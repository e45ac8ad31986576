select
    warehouse_id, customer_id, customer_name,
    count(*) as shipments,
    sum(profit_inr)::decimal(22, 2) as total_profit,
    rank() over (partition by warehouse_id order by total_profit desc) as rnk
from ${flat_file_export}
where delivery_status != 'Cancelled'
group by warehouse_id, customer_id, customer_name
qualify rnk <= 10
