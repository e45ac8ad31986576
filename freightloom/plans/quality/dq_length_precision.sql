select
    target, column_name,
    count(text) as checked,
    count(*) filter (cells.unreadable) as unreadable,
    count(*) filter (cells.too_large) as too_large
from ${declared_columns}
left join ${csv_cells} as cells using (target, column_name)
group by all
