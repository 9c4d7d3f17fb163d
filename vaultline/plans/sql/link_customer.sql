-- link_customer: one row per key from the first batch holding it; the smallest source row wins.
with src as (select * from raw_customer),
ranked as (
  select *, row_number() over (partition by customer_id
                               order by ingest_date, customer_id asc nulls first, store_id asc nulls first, first_name asc nulls first, last_name asc nulls first, email asc nulls first, address_id asc nulls first, activebool asc nulls first, create_date asc nulls first, active asc nulls first, src_file) as rn
  from src)
select sha256(cast(customer_id as varchar)) as customer_key, first_name, last_name, create_date, src_file as rec_src, cast(ingest_date as timestamp) as load_date
from ranked where rn = 1
