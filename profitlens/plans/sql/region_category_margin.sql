SELECT region, category, sub_category, count(*) AS lines, sum(sales) AS total_sales, sum(profit) AS total_profit, CAST((CAST((sum(profit)) * 100 AS HUGEINT) * 1000000) // NULLIF(CAST((sum(sales)) * 100 AS HUGEINT), 0) AS DECIMAL(31,0)) * CAST(0.000001 AS DECIMAL(7,6)) AS profit_margin_pct,
       CAST(coalesce(sum(CASE WHEN profit < 0 THEN 1 ELSE 0 END), 0) AS BIGINT) AS loss_line_count FROM detail GROUP BY region, category, sub_category
