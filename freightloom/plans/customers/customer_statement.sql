select
    shipment_id, customer_id, shipment_date,
    row_number() over so_far as sequence_no,
    (sum(freight_revenue_inr) over so_far)::decimal(22, 2) as running_revenue,
    (sum(profit_inr) over so_far)::decimal(22, 2) as running_profit
from shipments
where delivery_status != 'Cancelled'
window so_far as (partition by customer_id order by shipment_date, shipment_id)
