-- sat_store: one version per key whenever its tracked values change between batches.
with t as (select store_id, ingest_date, src_file, sha256(cast(manager_staff_id as varchar)) as manager_staff_key, sha256(cast(address_id as varchar)) as address_key from raw_store),
b as (select *, row_number() over (partition by store_id, ingest_date order by manager_staff_key asc nulls first, address_key asc nulls first) as rn from t),
v as (select *, sha256(case when (manager_staff_key) is null then 'N' else cast(length(cast(manager_staff_key as varchar)) as varchar) || ':' || cast(manager_staff_key as varchar) end || '|' || case when (address_key) is null then 'N' else cast(length(cast(address_key as varchar)) as varchar) || ':' || cast(address_key as varchar) end) as hash_diff from b where rn = 1),
c as (select *, lag(hash_diff) over (partition by store_id order by ingest_date) as prev from v),
s as (select * from c where prev is null or prev <> hash_diff)
select sha256(cast(store_id as varchar)) as store_key, manager_staff_key, address_key, hash_diff, src_file as rec_src,
       cast(ingest_date as timestamp) as start_date,
       lead(cast(ingest_date as timestamp)) over (partition by store_id order by ingest_date) as end_date
from s
