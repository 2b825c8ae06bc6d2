-- The star schema over the order_lines feed, as CTEs.
-- Exact decimals: ratios use the unscaled integers (value * 100) and
-- truncating integer division, so they match the warehouse's truncation.
WITH stg AS (
  SELECT row_id, order_id, order_date, ship_date, ship_mode, customer_id, customer_name,
         segment, country, city, state, postal_code, region, product_id, category,
         sub_category, product_name, sales, quantity, discount, profit
  FROM order_lines
),
dim_customer AS (
  SELECT CAST(row_number() OVER (ORDER BY customer_id NULLS FIRST, country NULLS FIRST,
              city NULLS FIRST, state NULLS FIRST, postal_code NULLS FIRST, region NULLS FIRST) AS BIGINT) AS customer_key,
         customer_id, customer_name, segment, country, city, state, postal_code, region
  FROM (SELECT customer_id, country, city, state, postal_code, region,
               max(customer_name) AS customer_name, max(segment) AS segment
        FROM stg GROUP BY customer_id, country, city, state, postal_code, region) g
),
dim_product AS (
  SELECT CAST(row_number() OVER (ORDER BY product_id NULLS FIRST) AS BIGINT) AS product_key,
         product_id, category, sub_category, product_name
  FROM (SELECT product_id, max(category) AS category, max(sub_category) AS sub_category,
               max(product_name) AS product_name
        FROM stg GROUP BY product_id) g
),
spine AS (
  SELECT CAST(unnest(generate_series(lo, greatest(lo, hi), INTERVAL 1 DAY)) AS DATE) AS calendar_date
  FROM (SELECT min(order_date) AS lo, max(ship_date) AS hi FROM stg) b
),
dim_date AS (
  SELECT CAST(strftime(calendar_date, '%Y%m%d') AS INTEGER) AS date_key,
         calendar_date,
         CAST(year(calendar_date) AS INTEGER) AS year,
         CAST(quarter(calendar_date) AS INTEGER) AS quarter,
         CAST(month(calendar_date) AS INTEGER) AS month,
         monthname(calendar_date) AS month_name,
         CAST(day(calendar_date) AS INTEGER) AS day_of_month,
         CAST(dayofweek(calendar_date) + 1 AS INTEGER) AS day_of_week,
         CAST(floor((dayofyear(calendar_date) + dayofweek(date_trunc('year', calendar_date)) + 1 - 2) / 7) + 1 AS INTEGER) AS week_of_year
  FROM spine
),
matched AS (
  SELECT s.*, c.customer_key, p.product_key, od.date_key AS order_date_key, sd.date_key AS ship_date_key,
         CAST(s.profit * 100 AS HUGEINT) AS p_units, CAST(s.sales * 100 AS HUGEINT) AS s_units
  FROM stg s
  JOIN dim_customer c
    ON s.customer_id = c.customer_id AND s.country = c.country AND s.city = c.city
   AND s.state = c.state AND s.region = c.region
   AND coalesce(s.postal_code, '') = coalesce(c.postal_code, '')
  JOIN dim_product p ON s.product_id = p.product_id
  JOIN dim_date od ON s.order_date = od.calendar_date
  JOIN dim_date sd ON s.ship_date = sd.calendar_date
),
margins AS (
  SELECT *, (p_units * 10000000) // NULLIF(s_units, 0) AS m7 FROM matched
),
fact_sales AS (
  SELECT CAST(row_number() OVER (ORDER BY row_id NULLS FIRST, order_id NULLS FIRST,
              order_date_key NULLS FIRST, ship_date_key NULLS FIRST, customer_key NULLS FIRST,
              product_key NULLS FIRST, ship_mode NULLS FIRST, sales NULLS FIRST,
              quantity NULLS FIRST, discount NULLS FIRST, profit NULLS FIRST) AS BIGINT) AS sales_key,
         order_id, row_id, order_date_key, ship_date_key, customer_key, product_key, ship_mode,
         sales, quantity, discount, profit,
         CAST(CASE WHEN profit IS NULL THEN 1 ELSE 0 END AS INTEGER) AS profit_missing_flag,
         CAST(CAST(CASE WHEN abs(m7) % 10 >= 5 THEN m7 // 10 + sign(m7) ELSE m7 // 10 END AS DECIMAL(31,0))
              * CAST(0.000001 AS DECIMAL(7,6)) AS DECIMAL(12,6)) AS margin_pct,
         CAST(CASE WHEN profit <= -1000.00 THEN 1 ELSE 0 END AS INTEGER) AS extreme_loss_flag
  FROM margins
),
detail AS (
  SELECT f.*, od.calendar_date AS order_date, od.year, od.quarter, od.month, od.month_name,
         od.day_of_month, od.day_of_week, od.week_of_year, sd.calendar_date AS ship_date,
         c.customer_id, c.customer_name, c.segment, c.country, c.city, c.state, c.postal_code, c.region,
         p.product_id, p.category, p.sub_category, p.product_name
  FROM fact_sales f
  JOIN dim_customer c ON f.customer_key = c.customer_key
  JOIN dim_product p ON f.product_key = p.product_key
  JOIN dim_date od ON f.order_date_key = od.date_key
  JOIN dim_date sd ON f.ship_date_key = sd.date_key
)
