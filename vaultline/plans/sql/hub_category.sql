-- hub_category: one row per key from the first batch holding it; the smallest source row wins.
with src as (select * from raw_codes where feed = 'category'),
ranked as (
  select *, row_number() over (partition by code_id
                               order by ingest_date, feed asc nulls first, code_id asc nulls first, name asc nulls first, parent_id asc nulls first, src_file) as rn
  from src)
select sha256(cast(code_id as varchar)) as category_key, name as category, src_file as rec_src, cast(ingest_date as timestamp) as load_date
from ranked where rn = 1
