select
    shipments.*,
    warehouse_name, warehouses.region as warehouse_region, state,
    customer_name, customer_segment, customers.region as customer_region
from shipments
join warehouses using (warehouse_id)
join customers using (customer_id)
