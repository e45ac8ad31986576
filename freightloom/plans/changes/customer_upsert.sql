with winners as (
    select customer_id, customer_name, customer_segment, region
    from customer_feed
    where customer_id is not null
        and length(customer_name) <= 100
        and length(region) <= 50
        and customer_segment in ('Retail', 'E-commerce', 'Wholesale', 'Enterprise')
    qualify row_number() over (partition by customer_id order by changed_at desc, feed_id desc) = 1
), news as (
    from winners except from customers
)
select *, if(customer_id in (select customer_id from customers), 'updated', 'inserted') as action
from news
union all
select *, 'kept' from customers anti join news using (customer_id)
