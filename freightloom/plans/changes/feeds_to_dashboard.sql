-- Each level gives the merged table the name of the loaded one for the statements inside it.
with merged_customers as materialized (select * exclude (action) from ${customer_upsert})
from (
    with customers as (from merged_customers),
    merged_shipments as materialized (select * exclude (action) from ${shipment_upsert})
    from (with shipments as (from merged_shipments) from ${flat_file_export})
)
