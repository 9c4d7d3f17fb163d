-- link_payment: one row per key from the first batch holding it; the smallest source row wins.
with src as (select * from raw_payment),
ranked as (
  select *, row_number() over (partition by payment_id
                               order by ingest_date, payment_id asc nulls first, customer_id asc nulls first, staff_id asc nulls first, rental_id asc nulls first, amount asc nulls first, payment_date asc nulls first, src_file) as rn
  from src)
select sha256(cast(payment_id as varchar)) as payment_key, sha256(cast(customer_id as varchar)) as customer_key, sha256(cast(staff_id as varchar)) as staff_key, sha256(cast(rental_id as varchar)) as rental_key, amount, src_file as rec_src, cast(ingest_date as timestamp) as load_date
from ranked where rn = 1
