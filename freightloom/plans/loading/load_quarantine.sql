select target, file_name, line_no, reason, line
from ${load_verdicts}
where reason is not null
