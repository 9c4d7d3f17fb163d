-- never_rented_copies: copies no current rental references.
with r as (select * exclude (rn) from (select *, row_number() over (partition by rental_id order by ingest_date desc, rental_date asc nulls first, inventory_id asc nulls first, customer_id asc nulls first, return_date asc nulls first, staff_id asc nulls first) rn from raw_rental) where rn = 1), i as (select * exclude (rn) from (select *, row_number() over (partition by inventory_id order by ingest_date desc, film_id asc nulls first, store_id asc nulls first) rn from raw_inventory) where rn = 1)
select inventory_id, film_id, store_id from i
where inventory_id not in (select inventory_id from r where inventory_id is not null)
