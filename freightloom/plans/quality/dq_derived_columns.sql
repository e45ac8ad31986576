select
    shipment_id,
    profit_inr != freight_revenue_inr - operational_cost_inr as bad_profit,
    if(
        freight_revenue_inr > 0,
        100 * profit_inr
            not between (profit_margin_pct - 0.005) * freight_revenue_inr::decimal(20, 2)
            and (profit_margin_pct + 0.005) * freight_revenue_inr::decimal(20, 2),
        profit_margin_pct != 0
    ) as bad_margin,
    case
        when delivery_status = 'Delivered' then on_time_flag is not true
        when delivery_status in ('Delayed', 'Returned', 'Cancelled') then on_time_flag is not false
        when delivery_status = 'In Transit' then on_time_flag is not null
        else false
    end as bad_flag,
    delivery_date is not null and delivery_date - shipment_date != floor(actual_transit_days)
        as bad_delivery_date,
    delivery_status = 'Cancelled'
        and (shipment_value_inr != 0 or freight_revenue_inr != 0 or operational_cost_inr != 0)
        as bad_cancellation
from shipments
where bad_profit or bad_margin or bad_flag or bad_delivery_date or bad_cancellation
