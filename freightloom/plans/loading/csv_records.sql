-- One row for each data line, with its outcome and, if that is ok, its texts by column name.
select
    target, file_name, line_no, line,
    case
        when not bool_and(well_formed) then 'malformed'
        when bool_or(unreadable or too_large) then 'bad_value'
        else 'ok'
    end as outcome,
    bool_or(text is null and column_name not in ('delivery_date', 'on_time_flag')) as lacks_value,
    if(outcome = 'ok', map_from_entries(list((column_name, text))), null) as field
from ${csv_cells}
group by target, file_name, line_no, line
