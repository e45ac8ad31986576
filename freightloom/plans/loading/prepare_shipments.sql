-- Amounts are whole paise and days whole tenths until the end, so that halves round exactly.
with complete as (
    select distinct *, least(greatest(planned_days, 1), 10) as plan
    from bookings
    where columns(* exclude (extra_days, penalty_ratio)) is not null
), decided as (
    select
        *,
        case
            when status_roll < 0.03 then 'Cancelled'
            when status_roll < 0.05 then 'Returned'
            when status_roll < 0.20 then 'Delayed'
            when date '2026-06-30' - shipment_date < ceil(plan) then 'In Transit'
            else 'Delivered'
        end as status,
        (status in ('Delayed', 'Returned'))::int as setback,
        (status != 'Cancelled')::int as billed
    from complete
), priced as (
    select
        *,
        round_even(1000 * plan / 100, 0)::bigint as planned,
        round_even(1000 * (plan + setback * coalesce(extra_days, 0)) / 100, 0)::bigint as actual,
        billed * round_even((10000 * base_freight + 300 * declared_value) / 100, 0)::bigint
            as revenue,
        (10000 * (base_cost_ratio + setback * coalesce(penalty_ratio, 0)))::bigint as cost_ratio,
        round_even(revenue * cost_ratio / 10000, 0)::bigint as cost
    from decided
)
select
    shipment_id, shipment_date,
    if(status in ('In Transit', 'Cancelled'), null, shipment_date + floor(actual / 10)::int)
        as delivery_date,
    warehouse_id, customer_id,
    (planned * 0.1)::decimal(5, 1) as planned_transit_days,
    (actual * 0.1)::decimal(5, 1) as actual_transit_days,
    status as delivery_status,
    (billed * declared_value)::decimal(12, 2) as shipment_value_inr,
    (revenue * 0.01)::decimal(12, 2) as freight_revenue_inr,
    (cost * 0.01)::decimal(12, 2) as operational_cost_inr,
    ((revenue - cost) * 0.01)::decimal(12, 2) as profit_inr,
    if(revenue > 0, round_even(10000 * (revenue - cost) / revenue, 0)::bigint * 0.01, 0)
        ::decimal(5, 2) as profit_margin_pct,
    if(status = 'In Transit', null, status = 'Delivered') as on_time_flag
from priced
