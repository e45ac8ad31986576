with declared as ${declared_columns},
cells as ${star_cells},
columns_checked as (
    select
        target, column_name, kind,
        count(cells.target) as all_rows,
        count(value) as filled,
        count(distinct value) as different,
        count(*) filter (length(value) > size) as too_long
    from declared
    left join cells using (target, column_name)
    group by all
), derivations as (
    from (select count(nullif(columns(* exclude (shipment_id)), false)) from ${dq_derived_columns})
    unpivot (violations for rule in (columns(*)))
)
select
    target as table_name, column_name || '_required' as rule,
    all_rows as checked_rows, all_rows - filled as violations
from columns_checked
where column_name not in ('delivery_date', 'on_time_flag')
union all
select target, column_name || '_length', all_rows, too_long
from columns_checked
where kind = 'text'
union all
select target, column_name || '_unique', filled, filled - different
from columns_checked
where column_name in ('date', target[:-2] || '_id')
union all
select
    case rule
        when 'segment_domain' then 'customers'
        when 'month_range' then 'date_dim'
        when 'quarter_range' then 'date_dim'
        else 'shipments'
    end,
    *
from ${dq_check_rules}
union all
select 'shipments', column_name || '_exists', checked_rows, violations from ${dq_foreign_key}
union all
select 'shipments', rule, (select count(*) from shipments), violations from derivations
