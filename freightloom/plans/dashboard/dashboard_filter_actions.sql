with marks as (
    unpivot (
        select
            *,
            month(shipment_date)::text as month, warehouse_name as warehouse,
            delivery_status as status, customer_segment as segment
        from ${flat_file_export}
    ) on month, warehouse, status, segment into name sheet value label
), requested as (
    select 'period' as request, ['shipments', 'on_time_rate'] as wanted, *
    from marks
    where shipment_date between date '2026-01-01' and date '2026-03-31'
    union all
    select 'market', ['revenue', 'profit', 'blended_margin'], *
    from marks
    where warehouse_region in ('South', 'West') and customer_segment = 'Retail'
    union all
    select 'selection', ['shipments', 'revenue'], *
    from marks
    where warehouse_region = 'South'
        and (sheet = 'warehouse' or warehouse_name = 'Velmora Hub')
        and (sheet = 'status' or delivery_status = 'Delayed')
), figures as (
    select
        request, sheet, label, wanted,
        map {
            'shipments': count(*)::double,
            'revenue': sum(freight_revenue_inr)::double,
            'profit': sum(profit_inr)::double,
            'blended_margin': sum(profit_inr) / nullif(sum(freight_revenue_inr), 0),
            'on_time_rate': avg(on_time_flag::int)
        } as by_name
    from requested
    group by request, sheet, label, wanted
)
select request, sheet, label, measure, by_name[measure] as value
from (select *, unnest(wanted) as measure from figures)
