-- standalone
WITH o AS (
  SELECT order_id AS oid, CASE WHEN min(order_date) = max(order_date) THEN min(order_date) END AS a, CASE WHEN min(ship_date) = max(ship_date) THEN min(ship_date) END AS b,
         CASE WHEN min(ship_mode) = max(ship_mode) THEN min(ship_mode) END AS c, CASE WHEN min(customer_id) = max(customer_id) THEN min(customer_id) END AS d,
         CASE WHEN min(customer_name) = max(customer_name) THEN min(customer_name) END AS e, CASE WHEN min(segment) = max(segment) THEN min(segment) END AS f,
         CASE WHEN min(country) = max(country) THEN min(country) END AS g, CASE WHEN min(city) = max(city) THEN min(city) END AS h,
         CASE WHEN min(state) = max(state) THEN min(state) END AS i, CASE WHEN min(postal_code) = max(postal_code) THEN min(postal_code) END AS j,
         CASE WHEN min(region) = max(region) THEN min(region) END AS k
  FROM order_lines WHERE order_id IS NOT NULL GROUP BY order_id),
l AS (SELECT l.*, a, b, c, d, e, f, g, h, i, j, k, coalesce(state, i) AS st, coalesce(region, k) AS re FROM order_lines l LEFT JOIN o ON order_id = oid),
s AS (SELECT st AS of_state, min(re) AS r FROM l WHERE st IS NOT NULL GROUP BY st HAVING count(DISTINCT re) = 1)
SELECT row_id, order_id, coalesce(order_date, a), coalesce(ship_date, b), coalesce(ship_mode, c), coalesce(customer_id, d), coalesce(customer_name, e), coalesce(segment, f),
       coalesce(country, g), coalesce(city, h), st, coalesce(postal_code, j), coalesce(re, r), product_id, category, sub_category, product_name, sales, quantity, discount, profit,
       source_file, ingested_at,
       list_filter([CASE WHEN order_date IS NULL AND a IS NOT NULL THEN 'order_date' END, CASE WHEN ship_date IS NULL AND b IS NOT NULL THEN 'ship_date' END,
         CASE WHEN ship_mode IS NULL AND c IS NOT NULL THEN 'ship_mode' END, CASE WHEN customer_id IS NULL AND d IS NOT NULL THEN 'customer_id' END,
         CASE WHEN customer_name IS NULL AND e IS NOT NULL THEN 'customer_name' END, CASE WHEN segment IS NULL AND f IS NOT NULL THEN 'segment' END,
         CASE WHEN country IS NULL AND g IS NOT NULL THEN 'country' END, CASE WHEN city IS NULL AND h IS NOT NULL THEN 'city' END,
         CASE WHEN state IS NULL AND i IS NOT NULL THEN 'state' END, CASE WHEN postal_code IS NULL AND j IS NOT NULL THEN 'postal_code' END,
         CASE WHEN region IS NULL AND coalesce(re, r) IS NOT NULL THEN 'region' END], lambda x: x IS NOT NULL) AS filled_columns
FROM l LEFT JOIN s ON st = of_state
