-- sat_inventory: one version per key whenever its tracked values change between batches.
with t as (select inventory_id, ingest_date, src_file, sha256(cast(store_id as varchar)) as store_key from raw_inventory),
b as (select *, row_number() over (partition by inventory_id, ingest_date order by store_key asc nulls first) as rn from t),
v as (select *, sha256(case when (store_key) is null then 'N' else cast(length(cast(store_key as varchar)) as varchar) || ':' || cast(store_key as varchar) end) as hash_diff from b where rn = 1),
c as (select *, lag(hash_diff) over (partition by inventory_id order by ingest_date) as prev from v),
s as (select * from c where prev is null or prev <> hash_diff)
select sha256(cast(inventory_id as varchar)) as inventory_key, store_key, hash_diff, src_file as rec_src,
       cast(ingest_date as timestamp) as start_date,
       lead(cast(ingest_date as timestamp)) over (partition by inventory_id order by ingest_date) as end_date
from s
