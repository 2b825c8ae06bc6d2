SELECT sales_key, order_id, row_id, order_date, year, quarter, month, month_name, week_of_year,
       ship_date, customer_id, customer_name, segment, region, state, city, postal_code, product_id,
       category, sub_category, product_name, ship_mode, sales, quantity, discount, profit, margin_pct,
       profit_missing_flag, extreme_loss_flag
FROM detail
