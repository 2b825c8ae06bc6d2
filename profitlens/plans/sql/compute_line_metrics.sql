SELECT row_id, order_id, order_date, ship_date, ship_mode, customer_id, customer_name, segment, country, city, state, postal_code, region, product_id, category, sub_category, product_name, sales, quantity, discount, profit,
       CAST(CASE WHEN profit IS NULL THEN 1 ELSE 0 END AS INTEGER) AS profit_missing_flag,
       CAST(CAST(CASE WHEN abs(m7) % 10 >= 5 THEN m7 // 10 + sign(m7) ELSE m7 // 10 END AS DECIMAL(31,0))
            * CAST(0.000001 AS DECIMAL(7,6)) AS DECIMAL(12,6)) AS margin_pct,
       CAST(CASE WHEN profit <= -1000.00 THEN 1 ELSE 0 END AS INTEGER) AS extreme_loss_flag
FROM (SELECT *, (CAST(profit * 100 AS HUGEINT) * 10000000) // NULLIF(CAST(sales * 100 AS HUGEINT), 0) AS m7 FROM stg) s
