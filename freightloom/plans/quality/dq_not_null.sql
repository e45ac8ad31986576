with filled as (
    select 'shipment_feed' as table_name, *
    from (
        select
            count(*) as checked_rows,
            count(columns(
                * exclude (feed_id, changed_at, received_at, delivery_date, on_time_flag)
            ))
        from shipment_feed
    ) unpivot (present for column_name in (columns(* exclude (checked_rows))))
    union all
    select 'customer_feed', *
    from (
        select
            count(*) as checked_rows,
            count(columns(* exclude (feed_id, changed_at, received_at)))
        from customer_feed
    ) unpivot (present for column_name in (columns(* exclude (checked_rows))))
)
select table_name, column_name, checked_rows, checked_rows - present as violations
from filled
