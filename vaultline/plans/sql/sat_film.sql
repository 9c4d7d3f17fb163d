-- sat_film: one version per key whenever its tracked values change between batches.
with t as (select film_id, ingest_date, src_file, rental_duration as rental_duration, cast(rental_rate as decimal(18,2)) as rental_rate, cast(replacement_cost as decimal(18,2)) as replacement_cost, sha256(cast(rating as varchar)) as rating_key, special_features as special_features, fulltext as full_text from raw_film),
b as (select *, row_number() over (partition by film_id, ingest_date order by rental_duration asc nulls first, rental_rate asc nulls first, replacement_cost asc nulls first, rating_key asc nulls first, special_features asc nulls first, full_text asc nulls first) as rn from t),
v as (select *, sha256(case when (rental_duration) is null then 'N' else cast(length(cast(rental_duration as varchar)) as varchar) || ':' || cast(rental_duration as varchar) end || '|' || case when (rental_rate) is null then 'N' else cast(length(cast(rental_rate as varchar)) as varchar) || ':' || cast(rental_rate as varchar) end || '|' || case when (replacement_cost) is null then 'N' else cast(length(cast(replacement_cost as varchar)) as varchar) || ':' || cast(replacement_cost as varchar) end || '|' || case when (rating_key) is null then 'N' else cast(length(cast(rating_key as varchar)) as varchar) || ':' || cast(rating_key as varchar) end || '|' || case when (special_features) is null then 'N' else cast(length(cast(special_features as varchar)) as varchar) || ':' || cast(special_features as varchar) end || '|' || case when (full_text) is null then 'N' else cast(length(cast(full_text as varchar)) as varchar) || ':' || cast(full_text as varchar) end) as hash_diff from b where rn = 1),
c as (select *, lag(hash_diff) over (partition by film_id order by ingest_date) as prev from v),
s as (select * from c where prev is null or prev <> hash_diff)
select sha256(cast(film_id as varchar)) as film_key, rental_duration, cast(rental_rate as double) as rental_rate, cast(replacement_cost as double) as replacement_cost, rating_key, special_features, full_text, hash_diff, src_file as rec_src,
       cast(ingest_date as timestamp) as start_date,
       lead(cast(ingest_date as timestamp)) over (partition by film_id order by ingest_date) as end_date
from s
