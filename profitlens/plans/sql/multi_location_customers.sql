SELECT customer_id, count(*) AS location_count, count(DISTINCT city) AS city_count,
       count(DISTINCT postal_code) AS postal_code_count
FROM dim_customer WHERE customer_id IS NOT NULL GROUP BY customer_id HAVING count(*) >= 2
