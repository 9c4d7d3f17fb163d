-- customer_lifetime_value: spend and payments per payer with rentals per renter.
with r as (select * exclude (rn) from (select *, row_number() over (partition by rental_id order by ingest_date desc, rental_date asc nulls first, inventory_id asc nulls first, customer_id asc nulls first, return_date asc nulls first, staff_id asc nulls first) rn from raw_rental) where rn = 1), p as (select distinct payment_id, customer_id, staff_id, rental_id, amount, payment_date from raw_payment),
a as (select customer_id, sum(cast(amount as decimal(18,2))) as total, count(*) as payments from p group by 1),
b as (select customer_id, count(*) as rentals, min(rental_date) as first_rental, max(rental_date) as last_rental from r group by 1)
select coalesce(a.customer_id, b.customer_id) as customer_id, cast(coalesce(a.total, 0) as double) as total,
       coalesce(a.payments, 0) as payments, coalesce(b.rentals, 0) as rentals,
       timezone('UTC', b.first_rental) as first_rental, timezone('UTC', b.last_rental) as last_rental
from a full outer join b on a.customer_id = b.customer_id
