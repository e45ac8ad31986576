from (
    select
        count(*) as checked_rows,
        count(*)
            filter (customer_segment not in ('Retail', 'E-commerce', 'Wholesale', 'Enterprise'))
            as segment_domain
    from customers
    union all by name
    select
        count(*) as checked_rows,
        count(*) filter (month < 1 or month > 12) as month_range,
        count(*) filter (quarter < 1 or quarter > 4) as quarter_range
    from date_dim
    union all by name
    select
        count(*) as checked_rows,
        count(*) filter (not arrives and not stays_undated) as status_domain,
        count(*) filter (shipment_value_inr < 0) as value_non_negative,
        count(*) filter (freight_revenue_inr < 0) as revenue_non_negative,
        count(*) filter (operational_cost_inr < 0) as cost_non_negative,
        count(*) filter (actual_transit_days < 0) as actual_days_non_negative,
        count(*) filter (planned_transit_days <= 0) as planned_days_positive,
        count(*) filter (not if(delivery_date is null, stays_undated, arrives))
            as delivery_date_logic
    from (
        select
            *,
            delivery_status in ('Delivered', 'Delayed', 'Returned') as arrives,
            delivery_status in ('In Transit', 'Cancelled') as stays_undated
        from shipments
    )
) unpivot (violations for rule in (columns(* exclude (checked_rows))))
select rule, checked_rows, violations
