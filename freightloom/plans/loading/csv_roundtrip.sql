select
    target as table_name, column_name,
    count(cells.target) as row_count,
    row_count - count(value) as null_count,
    count(distinct value) as distinct_count,
    if(kind = 'text', coalesce(sum(length(value)), 0), null)::bigint as total_length
from ${declared_columns}
left join ${star_cells} as cells using (target, column_name)
group by target, column_name, kind
