-- standalone
SELECT order_id, row_id, order_date, customer_id, region, product_id, category, discount, sales, profit,
       min(ingested_at) AS first_ingested_at
FROM order_lines WHERE profit <= -1000.00 GROUP BY row_id, order_id, order_date, ship_date, ship_mode, customer_id, customer_name, segment, country, city, state, postal_code, region, product_id, category, sub_category, product_name, sales, quantity, discount, profit
