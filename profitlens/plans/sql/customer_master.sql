, l AS (SELECT customer_id, order_id, rtrim(customer_name, ' ') AS customer_name, rtrim(segment, ' ') AS segment, rtrim(country, ' ') AS country,
               rtrim(city, ' ') AS city, rtrim(state, ' ') AS state, rtrim(region, ' ') AS region FROM stg WHERE customer_id IS NOT NULL),
places AS (SELECT customer_id, lower(country) AS a, lower(city) AS b, lower(state) AS c, lower(region) AS d, count(DISTINCT order_id) AS n
           FROM l WHERE country IS NOT NULL AND city IS NOT NULL AND state IS NOT NULL AND region IS NOT NULL GROUP BY ALL),
home AS (SELECT *, count(*) OVER (PARTITION BY customer_id) AS locations FROM places
         QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY n DESC, a, b, c, d) = 1),
at_home AS (SELECT l.* FROM l JOIN home h ON l.customer_id = h.customer_id AND lower(country) = a AND lower(city) = b AND lower(state) = c AND lower(region) = d),
spelt AS (
  SELECT customer_id, 1 AS k, customer_name AS v FROM l UNION ALL SELECT customer_id, 2, segment FROM l
  UNION ALL SELECT customer_id, 3, country FROM at_home UNION ALL SELECT customer_id, 4, city FROM at_home
  UNION ALL SELECT customer_id, 5, state FROM at_home UNION ALL SELECT customer_id, 6, region FROM at_home),
usual AS (SELECT customer_id, k, v FROM spelt WHERE v IS NOT NULL GROUP BY customer_id, k, v
          QUALIFY row_number() OVER (PARTITION BY customer_id, k ORDER BY count(*) DESC, v DESC) = 1)
SELECT o.customer_id, max(v) FILTER (k = 1), max(v) FILTER (k = 2), max(v) FILTER (k = 3), max(v) FILTER (k = 4), max(v) FILTER (k = 5), max(v) FILTER (k = 6),
       coalesce(any_value(locations), 0), any_value(orders)
FROM (SELECT customer_id, count(DISTINCT order_id) AS orders FROM l GROUP BY 1) o
LEFT JOIN home h ON o.customer_id = h.customer_id LEFT JOIN usual u ON o.customer_id = u.customer_id GROUP BY o.customer_id
