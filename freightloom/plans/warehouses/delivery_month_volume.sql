select
    shipped.year as ship_year, shipped.month as ship_month,
    arrived.year as delivery_year, arrived.month as delivery_month,
    count(*) as shipments,
    count(*) filter (delivery_date is null) as undelivered
from shipments
join date_dim as shipped on shipped.date = shipment_date
left join date_dim as arrived on arrived.date = delivery_date
group by all
