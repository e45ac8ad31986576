select
    date_trunc('month', shipment_date)::date as ship_month,
    count(*) as shipments,
    min(shipment_date) as first_date,
    max(shipment_date) as last_date,
    sum(freight_revenue_inr)::decimal(22, 2) as total_revenue
from shipments
group by all
