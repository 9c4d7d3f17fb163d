-- sat_staff: one version per key whenever its tracked values change between batches.
with t as (select staff_id, ingest_date, src_file, sha256(cast(address_id as varchar)) as address_key, email as email, sha256(cast(store_id as varchar)) as store_key, active as active, username as username, password as password, picture as picture from raw_staff),
b as (select *, row_number() over (partition by staff_id, ingest_date order by address_key asc nulls first, email asc nulls first, store_key asc nulls first, active asc nulls first, username asc nulls first, password asc nulls first, picture asc nulls first) as rn from t),
v as (select *, sha256(case when (address_key) is null then 'N' else cast(length(cast(address_key as varchar)) as varchar) || ':' || cast(address_key as varchar) end || '|' || case when (email) is null then 'N' else cast(length(cast(email as varchar)) as varchar) || ':' || cast(email as varchar) end || '|' || case when (store_key) is null then 'N' else cast(length(cast(store_key as varchar)) as varchar) || ':' || cast(store_key as varchar) end || '|' || case when (active) is null then 'N' else cast(length(cast(active as varchar)) as varchar) || ':' || cast(active as varchar) end || '|' || case when (username) is null then 'N' else cast(length(cast(username as varchar)) as varchar) || ':' || cast(username as varchar) end || '|' || case when (password) is null then 'N' else cast(length(cast(password as varchar)) as varchar) || ':' || cast(password as varchar) end || '|' || case when (picture) is null then 'N' else cast(length(cast(picture as varchar)) as varchar) || ':' || cast(picture as varchar) end) as hash_diff from b where rn = 1),
c as (select *, lag(hash_diff) over (partition by staff_id order by ingest_date) as prev from v),
s as (select * from c where prev is null or prev <> hash_diff)
select sha256(cast(staff_id as varchar)) as staff_key, address_key, email, store_key, active, username, password, picture, hash_diff, src_file as rec_src,
       cast(ingest_date as timestamp) as start_date,
       lead(cast(ingest_date as timestamp)) over (partition by staff_id order by ingest_date) as end_date
from s
