with quarters as (
    select warehouse_id, year, quarter, sum(freight_revenue_inr)::decimal(22, 2) as total_revenue
    from shipments
    join date_dim on date = shipment_date
    where delivery_status != 'Cancelled'
    group by all
), compared as (
    select
        *,
        (
            select sum(total_revenue) from quarters
            where warehouse_id = q.warehouse_id and year = q.year and quarter <= q.quarter
        )::decimal(22, 2) as ytd_revenue,
        (
            select total_revenue from quarters
            where warehouse_id = q.warehouse_id and year = q.year - 1 and quarter = q.quarter
        ) as prior_year_revenue
    from quarters as q
)
select
    *,
    round(100000 * (total_revenue - prior_year_revenue) / nullif(100 * prior_year_revenue, 0)) / 10
        + 0 as growth_pct
from compared
