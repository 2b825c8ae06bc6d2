SELECT sales_key, order_id, sales, profit, discount, quantity, margin_pct, order_date, year, month,
       customer_name, segment, region, state, city, category, sub_category, product_name
FROM detail WHERE profit <= -1000.00
