with flat as ${flat_file_export}
select
    'monthly_trend' as sheet, month(shipment_date)::text as label, 'revenue' as measure,
    sum(freight_revenue_inr)::double as value
from flat group by all
union all
select 'monthly_trend', month(shipment_date)::text, 'profit', sum(profit_inr)::double
from flat group by all
union all
select 'on_time', warehouse_name, 'on_time_rate', avg(on_time_flag::int)
from flat group by all
union all
select 'status', delivery_status, 'shipments', count(*)
from flat group by all
union all
select
    'margin', customer_segment, 'blended_margin',
    sum(profit_inr) / nullif(sum(freight_revenue_inr), 0)
from flat group by all
