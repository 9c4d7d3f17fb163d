-- hub_store: one row per key from the first batch holding it; the smallest source row wins.
with src as (select * from raw_store),
ranked as (
  select *, row_number() over (partition by store_id
                               order by ingest_date, store_id asc nulls first, manager_staff_id asc nulls first, address_id asc nulls first, src_file) as rn
  from src)
select sha256(cast(store_id as varchar)) as store_key, store_id, src_file as rec_src, cast(ingest_date as timestamp) as load_date
from ranked where rn = 1
