SELECT order_id, min(order_date) AS order_date, count(*) AS lines, sum(sales) AS total_sales, sum(profit) AS total_profit, CAST((CAST((sum(profit)) * 100 AS HUGEINT) * 1000000) // NULLIF(CAST((sum(sales)) * 100 AS HUGEINT), 0) AS DECIMAL(31,0)) * CAST(0.000001 AS DECIMAL(7,6)) AS profit_margin_pct,
       CAST(max(extreme_loss_flag) AS INTEGER) AS has_extreme_loss
FROM detail WHERE order_id IS NOT NULL GROUP BY order_id
