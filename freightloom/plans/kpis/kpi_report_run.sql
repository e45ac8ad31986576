select 'shipment_detail' as report, count(*) as row_count from ${shipment_detail}
union all select 'on_time_by_warehouse', count(*) from ${on_time_by_warehouse}
union all select 'monthly_trend', count(*) from ${monthly_trend}
union all select 'status_by_region', count(*) from ${status_by_region}
union all select 'segment_profitability', count(*) from ${segment_profitability}
union all select 'top_customers', count(*) from ${top_customers}
union all select 'transit_vs_planned', count(*) from ${transit_vs_planned}
union all select 'warehouse_period_summary', count(*) from ${warehouse_period_summary}
union all select 'inactive_customers', count(*) from ${inactive_customers}
union all
select 'delivery_status_summary', count(*) from ${delivery_status_summary} where request = 'all'
