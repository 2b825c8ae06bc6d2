, t AS (SELECT count(DISTINCT CASE WHEN profit <= -1000.00 THEN order_id END) AS f, count(DISTINCT order_id) AS n FROM fact_sales)
SELECT f AS flagged_orders, n AS total_orders, CAST((CAST(f AS HUGEINT) * 1000000000000000) // NULLIF(CAST(n AS HUGEINT), 0) AS DECIMAL(22,0)) * CAST(0.000000000000001 AS DECIMAL(16,15)) AS pct_orders_flagged FROM t
