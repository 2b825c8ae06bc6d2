SELECT year, quarter, count(DISTINCT order_id) AS order_count, sum(sales) AS total_sales, sum(profit) AS total_profit, CAST(sum(quantity) AS BIGINT) AS total_quantity,
       CAST((CAST((sum(profit)) * 100 AS HUGEINT) * 1000000) // NULLIF(CAST((sum(sales)) * 100 AS HUGEINT), 0) AS DECIMAL(31,0)) * CAST(0.000001 AS DECIMAL(7,6)) AS profit_margin_pct FROM detail GROUP BY year, quarter
