-- One row for each data line, with its key and the first fault that it shows by itself.
select
    *,
    case target
        when 'warehouses' then field['warehouse_id']::bigint::text
        when 'customers' then field['customer_id']::bigint::text
        when 'date_dim' then field['date']
        else field['shipment_id']::bigint::text
    end as key,
    case
        when outcome != 'ok' then outcome
        when lacks_value then 'missing_value'
        when field['customer_segment']
                not in ('Retail', 'E-commerce', 'Wholesale', 'Enterprise')
            or field['month']::int not between 1 and 12
            or field['quarter']::int not between 1 and 4
            or field['shipment_value_inr']::decimal(12, 2) < 0
            or field['freight_revenue_inr']::decimal(12, 2) < 0
            or field['operational_cost_inr']::decimal(12, 2) < 0
            or field['actual_transit_days']::decimal(5, 1) < 0
            or field['planned_transit_days']::decimal(5, 1) <= 0
            or not list_contains(
                if(
                    field['delivery_date'] is null,
                    ['In Transit', 'Cancelled'],
                    ['Delivered', 'Delayed', 'Returned']
                ),
                field['delivery_status']
            )
            then 'check'
    end as own_fault
from ${csv_records}
