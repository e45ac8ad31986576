with facts as ${prepare_shipments},
days as (
    select unnest(generate_series(min(shipment_date), date '2026-07-14', interval 1 day)) as day
    from facts
), judged_warehouses as (
    select
        warehouse_id,
        case
            when contains(warehouse_name || region || state, chr(10)) then 'line_break'
            when length(warehouse_name) > 100 or length(region) > 50 or length(state) > 50
                then 'bad_value'
            when '' in (warehouse_name, region, state) then 'missing_value'
            else 'loaded'
        end as outcome
    from warehouses
), judged_customers as (
    select
        customer_id,
        case
            when contains(customer_name || customer_segment || region, chr(10)) then 'line_break'
            when length(customer_name) > 100 or length(customer_segment) > 50 or length(region) > 50
                then 'bad_value'
            when '' in (customer_name, customer_segment, region) then 'missing_value'
            when customer_segment not in ('Retail', 'E-commerce', 'Wholesale', 'Enterprise')
                then 'check'
            else 'loaded'
        end as outcome
    from customers
), outcomes as (
    select 'warehouses' as target, outcome from judged_warehouses
    union all select 'customers', outcome from judged_customers
    union all select 'date_dim', 'loaded' from days
    union all
    select
        'shipments',
        case
            when least(shipment_value_inr, freight_revenue_inr, operational_cost_inr) < 0
                or actual_transit_days < 0
                then 'check'
            when (warehouse_id, 'loaded')
                    not in (select warehouse_id, outcome from judged_warehouses)
                or (customer_id, 'loaded')
                    not in (select customer_id, outcome from judged_customers)
                or shipment_date not in (from days)
                or delivery_date not in (from days)
                then 'foreign_key'
            else 'loaded'
        end
    from facts
)
select target, outcome, count(*) as lines
from outcomes
group by all
