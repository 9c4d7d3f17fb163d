-- sat_rental: one version per key whenever its tracked values change between batches.
with t as (select rental_id, ingest_date, src_file, timezone('UTC', return_date) as return_date from raw_rental),
b as (select *, row_number() over (partition by rental_id, ingest_date order by return_date asc nulls first) as rn from t),
v as (select *, sha256(case when (strftime(return_date, '%Y-%m-%d %H:%M:%S.%f')) is null then 'N' else cast(length(cast(strftime(return_date, '%Y-%m-%d %H:%M:%S.%f') as varchar)) as varchar) || ':' || cast(strftime(return_date, '%Y-%m-%d %H:%M:%S.%f') as varchar) end) as hash_diff from b where rn = 1),
c as (select *, lag(hash_diff) over (partition by rental_id order by ingest_date) as prev from v),
s as (select * from c where prev is null or prev <> hash_diff)
select sha256(cast(rental_id as varchar)) as rental_key, return_date, hash_diff, src_file as rec_src,
       cast(ingest_date as timestamp) as start_date,
       lead(cast(ingest_date as timestamp)) over (partition by rental_id order by ingest_date) as end_date
from s
