-- sat_customer: one version per key whenever its tracked values change between batches.
with t as (select customer_id, ingest_date, src_file, sha256(cast(store_id as varchar)) as store_key, email as email, sha256(cast(address_id as varchar)) as address_key, activebool as active_bool, active as active, store_id, first_name, last_name, address_id, create_date from raw_customer),
b as (select *, row_number() over (partition by customer_id, ingest_date order by store_id nulls first, first_name nulls first, last_name nulls first, email nulls first, address_id nulls first, active_bool nulls first, create_date nulls first, active nulls first, src_file) as rn from t),
v as (select *, sha256(case when (store_key) is null then 'N' else cast(length(cast(store_key as varchar)) as varchar) || ':' || cast(store_key as varchar) end || '|' || case when (email) is null then 'N' else cast(length(cast(email as varchar)) as varchar) || ':' || cast(email as varchar) end || '|' || case when (address_key) is null then 'N' else cast(length(cast(address_key as varchar)) as varchar) || ':' || cast(address_key as varchar) end || '|' || case when (active_bool) is null then 'N' else cast(length(cast(active_bool as varchar)) as varchar) || ':' || cast(active_bool as varchar) end || '|' || case when (active) is null then 'N' else cast(length(cast(active as varchar)) as varchar) || ':' || cast(active as varchar) end) as hash_diff from b where rn = 1),
c as (select *, lag(hash_diff) over (partition by customer_id order by ingest_date) as prev from v),
s as (select * from c where prev is null or prev <> hash_diff)
select sha256(cast(customer_id as varchar)) as customer_key, store_key, email, address_key, active_bool, active, hash_diff, src_file as rec_src,
       cast(ingest_date as timestamp) as start_date,
       lead(cast(ingest_date as timestamp)) over (partition by customer_id order by ingest_date) as end_date
from s
