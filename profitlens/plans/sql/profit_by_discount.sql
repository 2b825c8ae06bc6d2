SELECT discount, count(*) AS transactions, sum(sales) AS total_sales, sum(profit) AS total_profit,
       CAST((CAST((sum(profit)) * 100 AS HUGEINT) * 1000000) // NULLIF(CAST(count(profit) AS HUGEINT) * 100, 0) AS DECIMAL(31,0)) * CAST(0.000001 AS DECIMAL(7,6)) AS avg_profit_per_line, CAST((CAST((sum(profit)) * 100 AS HUGEINT) * 1000000) // NULLIF(CAST((sum(sales)) * 100 AS HUGEINT), 0) AS DECIMAL(31,0)) * CAST(0.000001 AS DECIMAL(7,6)) AS profit_margin FROM fact_sales GROUP BY discount ORDER BY discount NULLS FIRST
