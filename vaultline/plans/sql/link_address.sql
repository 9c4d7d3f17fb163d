-- link_address: one row per key from the first batch holding it; the smallest source row wins.
with src as (select * from raw_address),
ranked as (
  select *, row_number() over (partition by address_id
                               order by ingest_date, address_id asc nulls first, address asc nulls first, address2 asc nulls first, district asc nulls first, city_id asc nulls first, postal_code asc nulls first, phone asc nulls first, src_file) as rn
  from src)
select sha256(cast(address_id as varchar)) as address_key, address, address2, district, sha256(cast(city_id as varchar)) as city_key, postal_code, phone, src_file as rec_src, cast(ingest_date as timestamp) as load_date
from ranked where rn = 1
