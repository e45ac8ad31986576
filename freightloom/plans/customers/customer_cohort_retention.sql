with billed as (
    select
        *,
        date_trunc('month', min(shipment_date) over (partition by customer_id))::date
            as cohort_month
    from shipments
    semi join customers using (customer_id)
    where delivery_status != 'Cancelled'
), cohorts as (
    select cohort_month, count(distinct customer_id) as cohort_size from billed group by all
)
select
    cohort_month,
    date_diff('month', cohort_month, shipment_date)::int as months_since,
    cohort_size,
    count(distinct customer_id) as active_customers,
    100 * active_customers / cohort_size as retention_pct,
    sum(freight_revenue_inr)::decimal(22, 2) as total_revenue
from billed
join cohorts using (cohort_month)
group by cohort_month, months_since, cohort_size
