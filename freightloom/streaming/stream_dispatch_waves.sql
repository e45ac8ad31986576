with dispatches as (
    select
        *,
        changed_at > lag(changed_at) over (partition by warehouse_id order by changed_at)
            + interval 30 minutes as opens_wave
    from (select distinct * from shipment_feed)
    where warehouse_id is not null
        and delivery_status = 'In Transit'
        and changed_at::date = shipment_date
), numbered as (
    select
        *,
        count(*) filter (opens_wave) over (partition by warehouse_id order by changed_at) as wave
    from dispatches
)
select
    warehouse_id,
    min(changed_at) as wave_start,
    max(changed_at) as wave_end,
    count(*) as messages,
    coalesce(sum(shipment_value_inr), 0)::decimal(22, 2) as total_value
from numbered
group by warehouse_id, wave
