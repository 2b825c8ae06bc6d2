, y AS (SELECT year, count(DISTINCT order_id) AS order_count, count(DISTINCT customer_id) AS customer_count,
                 sum(sales) AS total_sales, sum(profit) AS total_profit, CAST((CAST((sum(profit)) * 100 AS HUGEINT) * 1000000) // NULLIF(CAST((sum(sales)) * 100 AS HUGEINT), 0) AS DECIMAL(31,0)) * CAST(0.000001 AS DECIMAL(7,6)) AS profit_margin_pct FROM detail GROUP BY year),
l AS (SELECT *, lag(total_sales) OVER (ORDER BY year) AS prior_year_sales FROM y)
SELECT year, order_count, customer_count, total_sales, total_profit, profit_margin_pct, prior_year_sales,
       CAST((CAST((total_sales - prior_year_sales) * 100 AS HUGEINT) * 1000000) // NULLIF(CAST((prior_year_sales) * 100 AS HUGEINT), 0) AS DECIMAL(31,0)) * CAST(0.000001 AS DECIMAL(7,6)) AS yoy_sales_pct FROM l
