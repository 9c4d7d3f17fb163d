-- late_arrival_report: days from event day to the first arrival of each rental and payment.
with r as (select rental_id, min(ingest_date) as d, arg_min(rental_date, ingest_date) as t from raw_rental group by 1),
p as (select payment_id, min(ingest_date) as d, arg_min(payment_date, ingest_date) as t from raw_payment group by 1)
select 'rental' as feed, cast(d - cast(timezone('UTC', t) as date) as integer) as lag_days, count(*) as rows from r group by 1, 2
union all
select 'payment', cast(d - cast(timezone('UTC', t) as date) as integer), count(*) from p group by 1, 2
