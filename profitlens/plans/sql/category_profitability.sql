SELECT category, discount_bucket, sum(sales) AS total_sales, sum(profit) AS total_profit, CAST((CAST((sum(profit)) * 100 AS HUGEINT) * 1000000) // NULLIF(CAST((sum(sales)) * 100 AS HUGEINT), 0) AS DECIMAL(31,0)) * CAST(0.000001 AS DECIMAL(7,6)) AS profit_margin_pct
FROM (SELECT *, CASE WHEN discount = 0 THEN 'No Discount' WHEN discount <= 0.10 THEN '0–10%' WHEN discount <= 0.20 THEN '10–20%' WHEN discount <= 0.40 THEN '20–40%' ELSE '40%+' END AS discount_bucket FROM detail) b GROUP BY category, discount_bucket
