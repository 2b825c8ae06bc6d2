SELECT order_date, order_id, region, segment, category, sub_category, product_name, sales, profit, discount, quantity
FROM detail WHERE profit <= -1000.00 ORDER BY profit, sales_key LIMIT 25
