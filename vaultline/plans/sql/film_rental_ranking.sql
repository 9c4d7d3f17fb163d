-- film_rental_ranking: rentals per film over known copies, dense-ranked by count.
with r as (select * exclude (rn) from (select *, row_number() over (partition by rental_id order by ingest_date desc, rental_date asc nulls first, inventory_id asc nulls first, customer_id asc nulls first, return_date asc nulls first, staff_id asc nulls first) rn from raw_rental) where rn = 1), i as (select * exclude (rn) from (select *, row_number() over (partition by inventory_id order by ingest_date desc, film_id asc nulls first, store_id asc nulls first) rn from raw_inventory) where rn = 1), f as (select * exclude (rn) from (select *, row_number() over (partition by film_id order by ingest_date desc, title asc nulls first, description asc nulls first, release_year asc nulls first, language_id asc nulls first, rental_duration asc nulls first, rental_rate asc nulls first, length asc nulls first, replacement_cost asc nulls first, rating asc nulls first, special_features asc nulls first, fulltext asc nulls first) rn from raw_film) where rn = 1),
c as (select i.film_id, count(*) as rentals from r join i on r.inventory_id = i.inventory_id group by i.film_id)
select c.film_id, f.title, c.rentals, cast(dense_rank() over (order by c.rentals desc) as integer) as rank
from c left join f on c.film_id = f.film_id
