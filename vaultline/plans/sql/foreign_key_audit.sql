-- foreign_key_audit: reference values with no parent row in any batch, per declared reference.
with refs as (
  select 'raw_film.language_id' as reference, language_id as value from raw_film
  union all select 'raw_film_category.category_id', category_id from raw_film_category
  union all select 'raw_address.city_id', city_id from raw_address
  union all select 'raw_codes.parent_id', parent_id from raw_codes where feed = 'city'
  union all select 'raw_film_actor.film_id', film_id from raw_film_actor
  union all select 'raw_film_category.film_id', film_id from raw_film_category
  union all select 'raw_inventory.film_id', film_id from raw_inventory
  union all select 'raw_film_actor.actor_id', actor_id from raw_film_actor
  union all select 'raw_customer.address_id', address_id from raw_customer
  union all select 'raw_customer.store_id', store_id from raw_customer
  union all select 'raw_staff.address_id', address_id from raw_staff
  union all select 'raw_staff.store_id', store_id from raw_staff
  union all select 'raw_store.manager_staff_id', manager_staff_id from raw_store
  union all select 'raw_store.address_id', address_id from raw_store
  union all select 'raw_inventory.store_id', store_id from raw_inventory
  union all select 'raw_rental.inventory_id', inventory_id from raw_rental
  union all select 'raw_rental.customer_id', customer_id from raw_rental
  union all select 'raw_payment.customer_id', customer_id from raw_payment
  union all select 'raw_rental.staff_id', staff_id from raw_rental
  union all select 'raw_payment.staff_id', staff_id from raw_payment
  union all select 'raw_payment.rental_id', rental_id from raw_payment),
parents as (
  select 'raw_film.language_id' as reference, code_id as value from raw_codes where feed = 'language'
  union all select 'raw_film_category.category_id', code_id from raw_codes where feed = 'category'
  union all select 'raw_address.city_id', code_id from raw_codes where feed = 'city'
  union all select 'raw_codes.parent_id', code_id from raw_codes where feed = 'country'
  union all select 'raw_film_actor.film_id', film_id from raw_film
  union all select 'raw_film_category.film_id', film_id from raw_film
  union all select 'raw_inventory.film_id', film_id from raw_film
  union all select 'raw_film_actor.actor_id', actor_id from raw_actor
  union all select 'raw_customer.address_id', address_id from raw_address
  union all select 'raw_customer.store_id', store_id from raw_store
  union all select 'raw_staff.address_id', address_id from raw_address
  union all select 'raw_staff.store_id', store_id from raw_store
  union all select 'raw_store.manager_staff_id', staff_id from raw_staff
  union all select 'raw_store.address_id', address_id from raw_address
  union all select 'raw_inventory.store_id', store_id from raw_store
  union all select 'raw_rental.inventory_id', inventory_id from raw_inventory
  union all select 'raw_rental.customer_id', customer_id from raw_customer
  union all select 'raw_payment.customer_id', customer_id from raw_customer
  union all select 'raw_rental.staff_id', staff_id from raw_staff
  union all select 'raw_payment.staff_id', staff_id from raw_staff
  union all select 'raw_payment.rental_id', rental_id from raw_rental)
select reference, value, count(*) as child_rows from refs
where value is not null
  and not exists (select 1 from parents p where p.reference = refs.reference and p.value = refs.value)
group by reference, value
