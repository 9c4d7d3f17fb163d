-- link_film__actor: one row per key from the first batch holding it; the smallest source row wins.
with src as (select * from raw_film_actor),
ranked as (
  select *, row_number() over (partition by film_id, actor_id
                               order by ingest_date, film_id asc nulls first, actor_id asc nulls first, src_file) as rn
  from src)
select sha256(case when (film_id) is null then 'N' else cast(length(cast(film_id as varchar)) as varchar) || ':' || cast(film_id as varchar) end || '|' || case when (actor_id) is null then 'N' else cast(length(cast(actor_id as varchar)) as varchar) || ':' || cast(actor_id as varchar) end) as film__actor_key, sha256(cast(film_id as varchar)) as film_key, sha256(cast(actor_id as varchar)) as actor_key, cast(null as varchar) as hash_diff, src_file as rec_src, cast(ingest_date as timestamp) as load_date
from ranked where rn = 1
