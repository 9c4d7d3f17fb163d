-- link_inventory: one row per key from the first batch holding it; the smallest source row wins.
with src as (select * from raw_inventory),
ranked as (
  select *, row_number() over (partition by inventory_id
                               order by ingest_date, inventory_id asc nulls first, film_id asc nulls first, store_id asc nulls first, src_file) as rn
  from src)
select sha256(cast(inventory_id as varchar)) as inventory_key, inventory_id, sha256(cast(film_id as varchar)) as film_key, src_file as rec_src, cast(ingest_date as timestamp) as load_date
from ranked where rn = 1
