, t AS (SELECT year, category, CASE WHEN discount = 0 THEN 'No Discount' WHEN discount <= 0.10 THEN '0–10%' WHEN discount <= 0.20 THEN '10–20%' WHEN discount <= 0.40 THEN '20–40%' ELSE '40%+' END AS bucket,
               coalesce(sum(sales), 0) AS s, coalesce(sum(profit), 0) AS p FROM detail GROUP BY ALL),
years AS (SELECT year, lag(year) OVER (ORDER BY year) AS prior, sum(s) AS s1, lag(sum(s)) OVER (ORDER BY year) AS s0 FROM t GROUP BY year),
g AS (SELECT y.year, y.prior, k.category, k.bucket, CAST(y.s1 AS DOUBLE) / nullif(CAST(y.s0 AS DOUBLE), 0) AS g
      FROM years y JOIN (SELECT DISTINCT year, category, bucket FROM t) k ON k.year IN (y.year, y.prior) WHERE y.prior IS NOT NULL GROUP BY ALL),
v AS (SELECT g.*, coalesce(a.s, 0) AS s1, coalesce(a.p, 0) AS p1, coalesce(b.s, 0) AS s0, coalesce(b.p, 0) AS p0 FROM g
      LEFT JOIN t a ON a.year = g.year AND a.category IS NOT DISTINCT FROM g.category AND a.bucket = g.bucket
      LEFT JOIN t b ON b.year = g.prior AND b.category IS NOT DISTINCT FROM g.category AND b.bucket = g.bucket)
SELECT year, prior, category, bucket, p1 - p0,
       CASE WHEN g IS NULL THEN NULL WHEN s0 = 0 THEN 0 ELSE CAST(p0 AS DOUBLE) * (g - 1) END,
       CASE WHEN g IS NULL THEN NULL WHEN s0 = 0 THEN CAST(p1 - p0 AS DOUBLE) ELSE (CAST(s1 AS DOUBLE) - CAST(s0 AS DOUBLE) * g) * (CAST(p0 AS DOUBLE) / CAST(s0 AS DOUBLE)) END,
       CASE WHEN g IS NULL THEN NULL WHEN s0 = 0 THEN 0 ELSE CAST(p1 AS DOUBLE) - CAST(s1 AS DOUBLE) * (CAST(p0 AS DOUBLE) / CAST(s0 AS DOUBLE)) END
FROM v
