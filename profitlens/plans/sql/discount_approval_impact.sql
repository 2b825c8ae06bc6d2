, t(discount_threshold) AS (VALUES (CAST(0.1 AS DECIMAL(6,3))), (CAST(0.2 AS DECIMAL(6,3))), (CAST(0.4 AS DECIMAL(6,3)))),
n AS (SELECT count(DISTINCT order_id) AS total FROM fact_sales),
h AS (SELECT t.discount_threshold, count(f.discount) AS approval_lines, count(DISTINCT f.order_id) AS approval_orders, sum(f.sales) AS total_sales,
             sum(f.profit) AS total_profit, CAST(coalesce(sum(f.extreme_loss_flag), 0) AS BIGINT) AS extreme_loss_lines
      FROM t LEFT JOIN fact_sales f ON f.discount > t.discount_threshold GROUP BY t.discount_threshold)
SELECT discount_threshold, approval_lines, approval_orders,
       CAST((CAST(approval_orders AS HUGEINT) * 1000000000000000) // NULLIF(CAST(total AS HUGEINT), 0) AS DECIMAL(22,0)) * CAST(0.000000000000001 AS DECIMAL(16,15)) AS pct_orders,
       total_sales, total_profit, extreme_loss_lines
FROM h, n
