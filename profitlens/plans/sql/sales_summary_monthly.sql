SELECT year, month, max(month_name) AS month_name, count(DISTINCT order_id) AS order_count,
       count(DISTINCT customer_key) AS customer_count, sum(sales) AS total_sales, sum(profit) AS total_profit, CAST(sum(quantity) AS BIGINT) AS total_quantity,
       CAST((CAST((sum(profit)) * 100 AS HUGEINT) * 1000000) // NULLIF(CAST((sum(sales)) * 100 AS HUGEINT), 0) AS DECIMAL(31,0)) * CAST(0.000001 AS DECIMAL(7,6)) AS profit_margin_pct,
       CAST((CAST((sum(discount)) * 1000 AS HUGEINT) * 1000000) // NULLIF(CAST(count(discount) AS HUGEINT) * 1000, 0) AS DECIMAL(31,0)) * CAST(0.000001 AS DECIMAL(7,6)) AS avg_discount,
       CAST(coalesce(sum(CASE WHEN profit_missing_flag = 1 THEN 1 ELSE 0 END), 0) AS BIGINT) AS profit_missing_lines,
       CAST(coalesce(sum(CASE WHEN extreme_loss_flag = 1 THEN 1 ELSE 0 END), 0) AS BIGINT) AS extreme_loss_lines
FROM detail GROUP BY year, month
