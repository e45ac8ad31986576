-- Percentages divide whole paise, so that a tie is still a tie in floating point.
with months as (
    select
        ship_year, ship_month_num, min(ship_month_name) as ship_month_name,
        sum(freight_revenue_inr)::decimal(22, 2) as total_revenue,
        sum(profit_inr)::decimal(22, 2) as total_profit,
        row_number() over (order by ship_year, ship_month_num) as place
    from ${shipment_detail}
    where delivery_status != 'Cancelled'
    group by ship_year, ship_month_num
)
select
    this.* exclude (place),
    round(100000 * this.total_profit / nullif(100 * this.total_revenue, 0)) / 10 + 0
        as profit_margin_pct,
    (this.total_revenue - earlier.total_revenue)::decimal(22, 2) as mom_revenue_change,
    round(100000 * mom_revenue_change / nullif(100 * earlier.total_revenue, 0)) / 10 + 0
        as mom_growth_pct
from months as this
left join months as earlier on earlier.place = this.place - 1
