-- link_rental: one row per key from the first batch holding it; the smallest source row wins.
with src as (select * from raw_rental),
ranked as (
  select *, row_number() over (partition by rental_id
                               order by ingest_date, rental_id asc nulls first, rental_date asc nulls first, inventory_id asc nulls first, customer_id asc nulls first, return_date asc nulls first, staff_id asc nulls first, src_file) as rn
  from src)
select sha256(cast(rental_id as varchar)) as rental_key, timezone('UTC', rental_date) as rental_date, sha256(cast(inventory_id as varchar)) as inventory_key, sha256(cast(customer_id as varchar)) as customer_key, sha256(cast(staff_id as varchar)) as staff_key, src_file as rec_src, cast(ingest_date as timestamp) as load_date
from ranked where rn = 1
