-- Each pass tests what the last one left, for as long as it removed something at that warehouse.
with recursive passes as (
    select
        shipment_id, warehouse_id, profit_margin_pct, (100 * profit_margin_pct)::hugeint as x,
        0 as number, false as is_removed
    from shipments
    where delivery_status != 'Cancelled' and freight_revenue_inr > 0
    union all
    select
        shipment_id, warehouse_id, profit_margin_pct, x, number + 1,
        (n * x - total) * (n * x - total) > 9 * (n * squares - total * total)
    from (
        select
            *,
            bool_or(is_removed or number = 0) over warehouse as goes_on,
            count(*) filter (not is_removed) over warehouse as n,
            sum(x) filter (not is_removed) over warehouse as total,
            sum(x * x) filter (not is_removed) over warehouse as squares
        from passes
        window warehouse as (partition by warehouse_id)
    )
    where goes_on and not is_removed
)
select shipment_id, warehouse_id, profit_margin_pct, number as removed_in_round
from passes
where is_removed
