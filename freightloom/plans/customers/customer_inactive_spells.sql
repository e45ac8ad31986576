with visits as (
    select distinct customer_id, shipment_date, max(shipment_date) over () as today from shipments
), gaps as (
    select *, lead(shipment_date) over (partition by customer_id order by shipment_date) as next
    from visits
    semi join customers using (customer_id)
)
select
    customer_id,
    shipment_date + 31 as spell_start,
    coalesce(next - 1, today) as spell_end,
    (spell_end - spell_start + 1)::int as spell_days,
    next is null as ongoing
from gaps
where spell_days > 0
