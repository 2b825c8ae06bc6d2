SELECT row_id, order_id, order_date, ship_date, ship_mode, customer_id, customer_name, segment, country, city, state, postal_code, region, product_id, category, sub_category, product_name, sales, quantity, discount, profit FROM stg
ORDER BY order_date NULLS FIRST, order_id NULLS FIRST, row_id NULLS FIRST, ship_date NULLS FIRST, ship_mode NULLS FIRST,
  customer_id NULLS FIRST, customer_name NULLS FIRST, segment NULLS FIRST, country NULLS FIRST, city NULLS FIRST,
  state NULLS FIRST, postal_code NULLS FIRST, region NULLS FIRST, product_id NULLS FIRST, category NULLS FIRST,
  sub_category NULLS FIRST, product_name NULLS FIRST, sales NULLS FIRST, quantity NULLS FIRST, discount NULLS FIRST,
  profit NULLS FIRST
LIMIT 10
