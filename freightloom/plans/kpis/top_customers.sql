select
    customer_name, customer_segment,
    sum(profit_inr)::decimal(22, 2) as total_profit,
    rank() over (order by total_profit desc) as rnk
from ${shipment_detail}
where delivery_status != 'Cancelled'
group by customer_name, customer_segment
qualify rnk <= 10
