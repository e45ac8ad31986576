select
    warehouse_name,
    count(on_time_flag) as terminal_shipments,
    count(*) filter (on_time_flag) as on_time_shipments,
    round(1000 * on_time_shipments / terminal_shipments) / 10 as on_time_pct
from ${shipment_detail}
group by warehouse_name
having terminal_shipments > 0
