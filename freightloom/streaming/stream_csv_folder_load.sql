select
    file_name,
    count(outcome) as data_lines,
    count(*) filter (outcome = 'malformed') as malformed_lines,
    count(*) filter (outcome = 'bad_value') as bad_value_lines,
    count(*) filter (outcome = 'ok') as typed_lines,
    coalesce(sum(freight_revenue_inr), 0)::decimal(22, 2) as total_revenue
from (select distinct file_name from shipments_csv)
left join ${csv_typed_read} using (file_name)
group by all
