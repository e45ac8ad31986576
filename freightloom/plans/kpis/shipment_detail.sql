select
    shipment_id, shipment_date,
    year as ship_year, month as ship_month_num, month_name as ship_month_name,
    quarter as ship_quarter, delivery_date,
    warehouse_name, warehouses.region as warehouse_region,
    customer_name, customer_segment, customers.region as customer_region,
    shipments.* exclude (shipment_id, shipment_date, delivery_date, warehouse_id, customer_id)
from shipments
join date_dim on date = shipment_date
join warehouses using (warehouse_id)
join customers using (customer_id)
