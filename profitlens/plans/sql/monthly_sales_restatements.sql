-- standalone
WITH l AS (SELECT CAST(date_trunc('month', order_date) AS DATE) AS m, sales, profit,
                  CAST(date_trunc('month', DATE '1970-01-01' + CAST(floor(epoch(min(ingested_at)) / 86400) AS INTEGER)) AS DATE) AS a
           FROM order_lines WHERE order_date IS NOT NULL
           GROUP BY row_id, order_id, order_date, ship_date, ship_mode, customer_id, customer_name, segment, country, city, state, postal_code, region,
                    product_id, category, sub_category, product_name, sales, quantity, discount, profit),
k AS (SELECT t.m, t.a, count(*) FILTER (l.a = t.a) AS new_lines, count(*) FILTER (l.a <= t.a) AS known_lines, sum(l.sales) FILTER (l.a <= t.a) AS s,
             sum(l.profit) FILTER (l.a <= t.a) AS p, sum(l.sales) AS final
      FROM (SELECT DISTINCT m, a FROM l) t JOIN l ON l.m = t.m GROUP BY t.m, t.a)
SELECT m AS order_month, a AS arrival_month, new_lines, known_lines, s AS known_sales, p AS known_profit,
       CAST((CAST(s * 100 AS HUGEINT) * 1000000) // NULLIF(CAST(final * 100 AS HUGEINT), 0) AS DECIMAL(31,0)) * CAST(0.000001 AS DECIMAL(7,6)) AS known_sales_share
FROM k
