select
    warehouse_region,
    count(*) as shipments,
    100 * count(*) / sum(count(*)) over () as share_pct,
    round_even(share_pct, 0)::int || '%' as share_label
from ${flat_file_export}
group by warehouse_region
