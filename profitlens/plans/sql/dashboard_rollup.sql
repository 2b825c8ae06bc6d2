, periods AS (SELECT 'month' AS period UNION ALL SELECT 'quarter' UNION ALL SELECT 'year' UNION ALL SELECT 'all'),
dated AS (SELECT period, CASE period WHEN 'month' THEN date_trunc('month', order_date) WHEN 'quarter' THEN date_trunc('quarter', order_date)
                                     WHEN 'year' THEN date_trunc('year', order_date) END::DATE AS period_start, d.* FROM detail d, periods)
SELECT period, period_start, region, grouping(category) = 1, category, count(DISTINCT order_id), count(DISTINCT customer_id), count(DISTINCT product_id),
       sum(sales), sum(profit),
       CAST((CAST((sum(profit)) * 100 AS HUGEINT) * 1000000) // NULLIF(CAST((sum(sales)) * 100 AS HUGEINT), 0) AS DECIMAL(31,0)) * CAST(0.000001 AS DECIMAL(7,6))
FROM dated GROUP BY GROUPING SETS ((period, period_start, region, category), (period, period_start, region), (period, period_start, category), (period, period_start))
