with flat as ${flat_file_export},
billed as (from flat where delivery_status != 'Cancelled')
select
    'cards' as panel, 'all' as label,
    ['shipments', 'on_time_pct', 'revenue', 'avg_margin_pct'][position] as measure, value
from ${kpi_cards}
union all
select 'monthly', strftime(shipment_date, '%Y-%m'), 'revenue_k', sum(freight_revenue_inr) / 1000
from billed group by all
union all
select 'monthly', strftime(shipment_date, '%Y-%m'), 'profit_k', sum(profit_inr) / 1000
from billed group by all
union all
select 'warehouse', warehouse_name, 'on_time_pct', 100 * count(*) filter (on_time_flag) / count(*)
from flat where on_time_flag is not null group by all
union all
select 'status', delivery_status, 'shipments', shipments from ${status_breakdown}
union all
select
    'segment', customer_segment, 'margin_pct',
    100 * sum(profit_inr) / nullif(sum(freight_revenue_inr), 0)
from billed group by all
union all
select 'region', warehouse_region, 'shipments', shipments from ${region_volume_share}
union all
select 'region', warehouse_region, 'share_pct', share_pct from ${region_volume_share}
