, m AS (SELECT year, month, max(month_name) AS month_name, sum(sales) AS total_sales, sum(profit) AS total_profit FROM detail GROUP BY year, month),
l AS (SELECT *, lag(total_sales) OVER (ORDER BY year, month) AS prior_month_sales,
             lag(total_profit) OVER (ORDER BY year, month) AS prior_month_profit FROM m)
SELECT year, month, month_name, total_sales, total_profit, prior_month_sales,
       total_sales - prior_month_sales AS mom_sales_change,
       CAST((CAST((total_sales - prior_month_sales) * 100 AS HUGEINT) * 1000000) // NULLIF(CAST((prior_month_sales) * 100 AS HUGEINT), 0) AS DECIMAL(31,0)) * CAST(0.000001 AS DECIMAL(7,6)) AS mom_sales_pct
FROM l ORDER BY year, month LIMIT 24
