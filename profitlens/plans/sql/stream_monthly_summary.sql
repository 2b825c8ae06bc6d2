SELECT CAST(year(order_date) AS INTEGER) AS year, CAST(month(order_date) AS INTEGER) AS month, count(*) AS lines,
       count(DISTINCT order_id) AS order_count, sum(sales) AS total_sales, sum(profit) AS total_profit, CAST((CAST((sum(profit)) * 100 AS HUGEINT) * 1000000) // NULLIF(CAST((sum(sales)) * 100 AS HUGEINT), 0) AS DECIMAL(31,0)) * CAST(0.000001 AS DECIMAL(7,6)) AS profit_margin_pct, CAST(coalesce(sum(CASE WHEN profit <= -1000.00 THEN 1 ELSE 0 END), 0) AS BIGINT) AS extreme_loss_lines
FROM stg WHERE order_date IS NOT NULL GROUP BY ALL
