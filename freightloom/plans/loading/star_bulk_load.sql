select * exclude (file_name, line_no, outcome)
from ${csv_typed_read}
semi join (from ${load_verdicts} where target = 'shipments' and reason is null)
    using (file_name, line_no)
