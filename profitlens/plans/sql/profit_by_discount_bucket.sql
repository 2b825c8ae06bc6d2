SELECT discount_bucket, count(*) AS transactions, sum(sales) AS total_sales, sum(profit) AS total_profit,
       CAST((CAST((sum(profit)) * 100 AS HUGEINT) * 1000000) // NULLIF(CAST(count(profit) AS HUGEINT) * 100, 0) AS DECIMAL(31,0)) * CAST(0.000001 AS DECIMAL(7,6)) AS avg_profit_per_line, CAST((CAST((sum(profit)) * 100 AS HUGEINT) * 1000000) // NULLIF(CAST((sum(sales)) * 100 AS HUGEINT), 0) AS DECIMAL(31,0)) * CAST(0.000001 AS DECIMAL(7,6)) AS profit_margin FROM (SELECT *, CASE WHEN discount = 0 THEN 'No Discount' WHEN discount <= 0.10 THEN '0–10%' WHEN discount <= 0.20 THEN '10–20%' WHEN discount <= 0.40 THEN '20–40%' ELSE '40%+' END AS discount_bucket FROM fact_sales) b
GROUP BY discount_bucket
ORDER BY CASE discount_bucket WHEN 'No Discount' THEN 0 WHEN '0–10%' THEN 1 WHEN '10–20%' THEN 2 WHEN '20–40%' THEN 3 ELSE 4 END
