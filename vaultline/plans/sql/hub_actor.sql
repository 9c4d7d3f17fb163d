-- hub_actor: one row per key from the first batch holding it; the smallest source row wins.
with src as (select * from raw_actor),
ranked as (
  select *, row_number() over (partition by actor_id
                               order by ingest_date, actor_id asc nulls first, first_name asc nulls first, last_name asc nulls first, src_file) as rn
  from src)
select sha256(cast(actor_id as varchar)) as actor_key, first_name, last_name, src_file as rec_src, cast(ingest_date as timestamp) as load_date
from ranked where rn = 1
