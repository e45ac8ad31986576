select
    shipment_id, warehouse_name, customer_name, shipment_date,
    shipment_date + ceil(planned_transit_days)::int as due_date,
    (today - due_date)::int as days_overdue,
    shipment_value_inr
from (select *, max(shipment_date) over () as today from shipments)
left join warehouses using (warehouse_id)
left join customers using (customer_id)
where delivery_status = 'In Transit' and due_date <= today
