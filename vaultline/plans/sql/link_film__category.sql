-- link_film__category: one row per key from the first batch holding it; the smallest source row wins.
with src as (select * from raw_film_category),
ranked as (
  select *, row_number() over (partition by film_id, category_id
                               order by ingest_date, film_id asc nulls first, category_id asc nulls first, src_file) as rn
  from src)
select sha256(case when (film_id) is null then 'N' else cast(length(cast(film_id as varchar)) as varchar) || ':' || cast(film_id as varchar) end || '|' || case when (category_id) is null then 'N' else cast(length(cast(category_id as varchar)) as varchar) || ':' || cast(category_id as varchar) end) as film__category_key, sha256(cast(film_id as varchar)) as film_key, sha256(cast(category_id as varchar)) as category_key, src_file as rec_src, cast(ingest_date as timestamp) as load_date
from ranked where rn = 1
