with days as (
    select unnest(generate_series(min(shipment_date), max(shipment_date) + 14, interval 1 day)) as d
    from bookings
)
select
    d::date as date, year(d)::int as year, month(d)::int as month,
    strftime(d, '%b-%Y') as month_name, quarter(d)::int as quarter, dayname(d) as day_of_week
from days
