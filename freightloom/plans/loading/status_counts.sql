select delivery_status, count(*) as shipments
from shipments
group by all
