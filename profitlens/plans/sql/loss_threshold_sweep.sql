, t(threshold) AS (VALUES (CAST(-100 AS DECIMAL(12,2))), (CAST(-250 AS DECIMAL(12,2))), (CAST(-500 AS DECIMAL(12,2))),
                          (CAST(-1000 AS DECIMAL(12,2))), (CAST(-2000 AS DECIMAL(12,2))), (CAST(-5000 AS DECIMAL(12,2)))),
n AS (SELECT count(DISTINCT order_id) AS total FROM fact_sales),
h AS (SELECT t.threshold, count(f.profit) AS loss_lines, sum(f.profit) AS loss_profit, count(DISTINCT f.order_id) AS flagged_orders
      FROM t LEFT JOIN fact_sales f ON f.profit <= t.threshold GROUP BY t.threshold)
SELECT threshold, loss_lines, loss_profit, flagged_orders, CAST((CAST(flagged_orders AS HUGEINT) * 1000000000000000) // NULLIF(CAST(total AS HUGEINT), 0) AS DECIMAL(22,0)) * CAST(0.000000000000001 AS DECIMAL(16,15)) AS pct_orders_flagged
FROM h, n
