SELECT ship_mode, count(*) AS lines,
       CAST((CAST(sum(ship_date - order_date) AS HUGEINT) * 1000000) // NULLIF(CAST(count(*) AS HUGEINT), 0) AS DECIMAL(31,0)) * CAST(0.000001 AS DECIMAL(7,6)) AS avg_ship_days,
       CAST(min(ship_date - order_date) AS INTEGER) AS min_ship_days, CAST(max(ship_date - order_date) AS INTEGER) AS max_ship_days,
       CAST(coalesce(sum(CASE WHEN ship_date < order_date THEN 1 ELSE 0 END), 0) AS BIGINT) AS shipped_before_order
FROM detail GROUP BY ship_mode
