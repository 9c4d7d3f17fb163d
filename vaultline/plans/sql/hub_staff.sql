-- hub_staff: one row per key from the first batch holding it; the smallest source row wins.
with src as (select * from raw_staff),
ranked as (
  select *, row_number() over (partition by staff_id
                               order by ingest_date, staff_id asc nulls first, first_name asc nulls first, last_name asc nulls first, address_id asc nulls first, email asc nulls first, store_id asc nulls first, active asc nulls first, username asc nulls first, password asc nulls first, picture asc nulls first, src_file) as rn
  from src)
select sha256(cast(staff_id as varchar)) as staff_key, first_name, last_name, src_file as rec_src, cast(ingest_date as timestamp) as load_date
from ranked where rn = 1
