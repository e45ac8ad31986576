-- One row for each data line and declared column, with the field's text and what is wrong with it.
with declared as ${declared_columns},
lines as (
    select 'warehouses' as target, * from warehouses_csv
    union all select 'customers', * from customers_csv
    union all select 'date_dim', * from date_dim_csv
    union all select 'shipments', * from shipments_csv
), pieces as (
    select *, regexp_extract_all(line || ',', '("(?:[^"]|"")*"|[^",]*),', 1) as raw
    from lines
), split as (
    -- The quoting is whole if the pieces found make up the entire line.
    select
        *,
        case when array_to_string(raw, ',') = line then
            [if(piece like '"%', replace(piece[2:-2], '""', '"'), piece) for piece in raw]
        end as fields
    from pieces
), headers as (
    select target, file_name, fields as names
    from split
    join (select target, list_sort(list(column_name)) as wanted from declared group by target)
        using (target)
    where line_no = 1 and list_sort(fields) = wanted
), bound as (
    select
        target, file_name, line_no, line, column_name, kind, size, scale,
        coalesce(len(fields) = len(names), false) as well_formed,
        if(well_formed, nullif(fields[list_position(names, column_name)], ''), null) as text
    from split
    left join headers using (target, file_name)
    join declared using (target)
    where line_no != 1
)
select
    * exclude (kind, size, scale),
    text is not null and not case kind
        when 'text' then true
        when 'flag' then text in ('0', '1')
        when 'integer' then regexp_full_match(text, '-?[0-9]+')
        when 'decimal' then regexp_full_match(text, '-?[0-9]+(\.[0-9]+)?')
        else length(text) = 10 and try_cast(text as date)::text is not distinct from text
    end as unreadable,
    text is not null and not unreadable and case
        when kind = 'text' then length(text) > size
        when kind = 'integer' and size = 32 then try_cast(text as int) is null
        when kind = 'integer' then try_cast(text as bigint) is null
        when kind = 'decimal' and scale = 1 then try_cast(text as decimal(5, 1)) is null
        when kind = 'decimal' and size = 5 then try_cast(text as decimal(5, 2)) is null
        when kind = 'decimal' then try_cast(text as decimal(12, 2)) is null
        else false
    end as too_large
from bound
