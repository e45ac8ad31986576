-- Every value of the loaded star as text, nulls included, with its table and column.
select 'warehouses' as target, * from (select columns(*)::text from warehouses)
    unpivot include nulls (value for column_name in (columns(*)))
union all
select 'customers', * from (select columns(*)::text from customers)
    unpivot include nulls (value for column_name in (columns(*)))
union all
select 'date_dim', * from (select columns(*)::text from date_dim)
    unpivot include nulls (value for column_name in (columns(*)))
union all
select 'shipments', * from (select columns(*)::text from shipments)
    unpivot include nulls (value for column_name in (columns(*)))
