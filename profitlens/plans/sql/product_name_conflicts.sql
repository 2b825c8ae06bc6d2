SELECT product_id, count(DISTINCT product_name) AS name_count, count(*) AS line_count, max(product_name) AS kept_name
FROM stg WHERE product_id IS NOT NULL GROUP BY product_id HAVING count(DISTINCT product_name) >= 2
