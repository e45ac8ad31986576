with states as (
    select *, [customer_name, customer_segment, region] as profile
    from customer_feed
    where columns(*) is not null
    qualify row_number() over (partition by customer_id, changed_at order by feed_id desc) = 1
), openings as (
    from states
    qualify profile is distinct from
        lag(profile) over (partition by customer_id order by changed_at)
)
select
    customer_id,
    (row_number() over in_time)::int as version,
    customer_name, customer_segment, region,
    changed_at as valid_from,
    lead(changed_at) over in_time as valid_to
from openings
window in_time as (partition by customer_id order by changed_at)
