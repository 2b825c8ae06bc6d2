, c AS (SELECT customer_id, country, city, state, region, coalesce(postal_code, '') AS code, count(*) AS n FROM dim_customer GROUP BY ALL),
r AS (SELECT s.*, coalesce(c.n, 0) * count(p.product_id) OVER one * count(od.date_key) OVER one * count(sd.date_key) OVER one AS fact_lines,
             CASE WHEN s.customer_id IS NULL OR s.country IS NULL OR s.city IS NULL OR s.state IS NULL OR s.region IS NULL THEN 'customer'
                  WHEN s.product_id IS NULL THEN 'product' WHEN od.date_key IS NULL OR sd.date_key IS NULL THEN 'date' ELSE 'counted twice' END AS cause
      FROM (SELECT *, row_number() OVER () AS line FROM stg) s
      LEFT JOIN c ON s.customer_id = c.customer_id AND s.country = c.country AND s.city = c.city AND s.state = c.state AND s.region = c.region AND coalesce(s.postal_code, '') = code
      LEFT JOIN dim_product p ON s.product_id = p.product_id LEFT JOIN dim_date od ON s.order_date = od.calendar_date LEFT JOIN dim_date sd ON s.ship_date = sd.calendar_date
      WINDOW one AS (PARTITION BY line))
SELECT CAST(date_trunc('month', order_date) AS DATE) AS order_month, cause, count(*) AS staging_lines, CAST(sum(fact_lines - 1) AS BIGINT) AS line_difference,
       sum((fact_lines - 1) * coalesce(sales, 0)) AS sales_difference, sum((fact_lines - 1) * coalesce(profit, 0)) AS profit_difference
FROM r WHERE fact_lines <> 1 GROUP BY ALL
