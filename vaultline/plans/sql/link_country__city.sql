-- link_country__city: one row per key from the first batch holding it; the smallest source row wins.
with src as (select * from raw_codes where feed = 'city'),
ranked as (
  select *, row_number() over (partition by code_id
                               order by ingest_date, parent_id asc nulls first, name asc nulls first, src_file) as rn
  from src)
select sha256(case when (parent_id) is null then 'N' else cast(length(cast(parent_id as varchar)) as varchar) || ':' || cast(parent_id as varchar) end || '|' || case when (code_id) is null then 'N' else cast(length(cast(code_id as varchar)) as varchar) || ':' || cast(code_id as varchar) end) as country__city_key, sha256(cast(parent_id as varchar)) as country_key, sha256(cast(code_id as varchar)) as city_key, src_file as rec_src, cast(ingest_date as timestamp) as load_date
from ranked where rn = 1
