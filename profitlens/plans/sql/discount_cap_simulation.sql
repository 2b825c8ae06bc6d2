, priced AS (SELECT cap, category, sub_category, sales, profit, discount,
                    coalesce(sales IS NOT NULL AND profit IS NOT NULL AND discount > cap AND discount < 1, false) AS hit
             FROM detail, (SELECT unnest([0.100, 0.200, 0.400])::DECIMAL(6,3) AS cap) c)
SELECT cap, category, sub_category, count(*) FILTER (hit), sum(profit),
       coalesce(CAST(sum(CAST(CAST(sales AS DOUBLE) * CAST(discount - cap AS DOUBLE) / CAST(1 - discount AS DOUBLE) AS DECIMAL(28,14))) FILTER (hit) AS DOUBLE), 0),
       count(*) FILTER (profit < 0),
       count(*) FILTER (CASE WHEN hit THEN profit * (1 - discount) + sales * (discount - cap) < 0 ELSE profit < 0 END)
FROM priced GROUP BY ALL
