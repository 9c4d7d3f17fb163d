-- hub_rating: one row per key from the first batch holding it; the smallest source row wins.
with src as (select * from raw_film where rating is not null),
ranked as (
  select *, row_number() over (partition by rating
                               order by ingest_date, film_id asc nulls first, title asc nulls first, description asc nulls first, release_year asc nulls first, language_id asc nulls first, rental_duration asc nulls first, rental_rate asc nulls first, length asc nulls first, replacement_cost asc nulls first, rating asc nulls first, special_features asc nulls first, fulltext asc nulls first, src_file) as rn
  from src)
select sha256(cast(rating as varchar)) as rating_key, rating, src_file as rec_src, cast(ingest_date as timestamp) as load_date
from ranked where rn = 1
