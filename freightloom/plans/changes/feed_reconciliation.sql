with latest as (
    select * exclude (feed_id, changed_at, received_at)
    from shipment_feed
    where shipment_id is not null
    qualify row_number() over (partition by shipment_id order by changed_at desc, feed_id desc) = 1
), differing_cells as (
    from (select shipment_id, columns(* exclude (shipment_id))::text from latest)
        unpivot include nulls (value for name in (columns(* exclude (shipment_id))))
    except
    from (select shipment_id, columns(* exclude (shipment_id))::text from shipments)
        unpivot include nulls (value for name in (columns(* exclude (shipment_id))))
), differences as (
    select shipment_id, list(name order by name) as names
    from differing_cells
    semi join shipments using (shipment_id)
    group by all
)
select
    shipment_id,
    if(loaded.shipment_id is null, 'new', if(names is null, 'unchanged', 'changed')) as outcome,
    coalesce(names, []) as changed_columns,
    (latest.freight_revenue_inr - coalesce(loaded.freight_revenue_inr, 0))::decimal(22, 2)
        as revenue_change
from latest
left join shipments as loaded using (shipment_id)
left join differences using (shipment_id)
