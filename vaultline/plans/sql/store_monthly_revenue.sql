-- store_monthly_revenue: payments per current store of the rented copy and payment month.
with r as (select * exclude (rn) from (select *, row_number() over (partition by rental_id order by ingest_date desc, rental_date asc nulls first, inventory_id asc nulls first, customer_id asc nulls first, return_date asc nulls first, staff_id asc nulls first) rn from raw_rental) where rn = 1), i as (select * exclude (rn) from (select *, row_number() over (partition by inventory_id order by ingest_date desc, film_id asc nulls first, store_id asc nulls first) rn from raw_inventory) where rn = 1), p as (select distinct payment_id, customer_id, staff_id, rental_id, amount, payment_date from raw_payment)
select i.store_id, strftime(timezone('UTC', p.payment_date), '%Y-%m') as month,
       cast(sum(cast(p.amount as decimal(18,2))) as double) as revenue, count(*) as payments
from p left join r on p.rental_id = r.rental_id left join i on r.inventory_id = i.inventory_id
group by 1, 2
