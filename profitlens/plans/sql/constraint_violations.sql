SELECT 'dim_customer' AS table_name, 'not_null' AS rule, 'customer_key' AS column_name, CAST(coalesce(sum(CASE WHEN customer_key IS NULL THEN 1 ELSE 0 END), 0) AS BIGINT) AS violations FROM dim_customer
UNION ALL SELECT 'dim_customer' AS table_name, 'not_null' AS rule, 'customer_id' AS column_name, CAST(coalesce(sum(CASE WHEN customer_id IS NULL THEN 1 ELSE 0 END), 0) AS BIGINT) AS violations FROM dim_customer
UNION ALL SELECT 'dim_customer', 'unique', 'customer_key', CAST(coalesce(sum(n), 0) AS BIGINT) FROM (SELECT count(*) AS n FROM dim_customer WHERE customer_key IS NOT NULL GROUP BY customer_key HAVING count(*) > 1) d
UNION ALL SELECT 'dim_product' AS table_name, 'not_null' AS rule, 'product_key' AS column_name, CAST(coalesce(sum(CASE WHEN product_key IS NULL THEN 1 ELSE 0 END), 0) AS BIGINT) AS violations FROM dim_product
UNION ALL SELECT 'dim_product' AS table_name, 'not_null' AS rule, 'product_id' AS column_name, CAST(coalesce(sum(CASE WHEN product_id IS NULL THEN 1 ELSE 0 END), 0) AS BIGINT) AS violations FROM dim_product
UNION ALL SELECT 'dim_product', 'unique', 'product_key', CAST(coalesce(sum(n), 0) AS BIGINT) FROM (SELECT count(*) AS n FROM dim_product WHERE product_key IS NOT NULL GROUP BY product_key HAVING count(*) > 1) d
UNION ALL SELECT 'dim_product', 'unique', 'product_id', CAST(coalesce(sum(n), 0) AS BIGINT) FROM (SELECT count(*) AS n FROM dim_product WHERE product_id IS NOT NULL GROUP BY product_id HAVING count(*) > 1) d
UNION ALL SELECT 'dim_date' AS table_name, 'not_null' AS rule, 'date_key' AS column_name, CAST(coalesce(sum(CASE WHEN date_key IS NULL THEN 1 ELSE 0 END), 0) AS BIGINT) AS violations FROM dim_date
UNION ALL SELECT 'dim_date' AS table_name, 'not_null' AS rule, 'calendar_date' AS column_name, CAST(coalesce(sum(CASE WHEN calendar_date IS NULL THEN 1 ELSE 0 END), 0) AS BIGINT) AS violations FROM dim_date
UNION ALL SELECT 'dim_date' AS table_name, 'not_null' AS rule, 'year' AS column_name, CAST(coalesce(sum(CASE WHEN year IS NULL THEN 1 ELSE 0 END), 0) AS BIGINT) AS violations FROM dim_date
UNION ALL SELECT 'dim_date' AS table_name, 'not_null' AS rule, 'quarter' AS column_name, CAST(coalesce(sum(CASE WHEN quarter IS NULL THEN 1 ELSE 0 END), 0) AS BIGINT) AS violations FROM dim_date
UNION ALL SELECT 'dim_date' AS table_name, 'not_null' AS rule, 'month' AS column_name, CAST(coalesce(sum(CASE WHEN month IS NULL THEN 1 ELSE 0 END), 0) AS BIGINT) AS violations FROM dim_date
UNION ALL SELECT 'dim_date' AS table_name, 'not_null' AS rule, 'month_name' AS column_name, CAST(coalesce(sum(CASE WHEN month_name IS NULL THEN 1 ELSE 0 END), 0) AS BIGINT) AS violations FROM dim_date
UNION ALL SELECT 'dim_date' AS table_name, 'not_null' AS rule, 'day_of_month' AS column_name, CAST(coalesce(sum(CASE WHEN day_of_month IS NULL THEN 1 ELSE 0 END), 0) AS BIGINT) AS violations FROM dim_date
UNION ALL SELECT 'dim_date' AS table_name, 'not_null' AS rule, 'day_of_week' AS column_name, CAST(coalesce(sum(CASE WHEN day_of_week IS NULL THEN 1 ELSE 0 END), 0) AS BIGINT) AS violations FROM dim_date
UNION ALL SELECT 'dim_date' AS table_name, 'not_null' AS rule, 'week_of_year' AS column_name, CAST(coalesce(sum(CASE WHEN week_of_year IS NULL THEN 1 ELSE 0 END), 0) AS BIGINT) AS violations FROM dim_date
UNION ALL SELECT 'dim_date', 'unique', 'date_key', CAST(coalesce(sum(n), 0) AS BIGINT) FROM (SELECT count(*) AS n FROM dim_date WHERE date_key IS NOT NULL GROUP BY date_key HAVING count(*) > 1) d
UNION ALL SELECT 'dim_date', 'max_length', 'month_name', CAST(coalesce(sum(CASE WHEN length(month_name) > 20 THEN 1 ELSE 0 END), 0) AS BIGINT) FROM dim_date
UNION ALL SELECT 'fact_sales' AS table_name, 'not_null' AS rule, 'sales_key' AS column_name, CAST(coalesce(sum(CASE WHEN sales_key IS NULL THEN 1 ELSE 0 END), 0) AS BIGINT) AS violations FROM fact_sales
UNION ALL SELECT 'fact_sales' AS table_name, 'not_null' AS rule, 'order_id' AS column_name, CAST(coalesce(sum(CASE WHEN order_id IS NULL THEN 1 ELSE 0 END), 0) AS BIGINT) AS violations FROM fact_sales
UNION ALL SELECT 'fact_sales' AS table_name, 'not_null' AS rule, 'order_date_key' AS column_name, CAST(coalesce(sum(CASE WHEN order_date_key IS NULL THEN 1 ELSE 0 END), 0) AS BIGINT) AS violations FROM fact_sales
UNION ALL SELECT 'fact_sales' AS table_name, 'not_null' AS rule, 'ship_date_key' AS column_name, CAST(coalesce(sum(CASE WHEN ship_date_key IS NULL THEN 1 ELSE 0 END), 0) AS BIGINT) AS violations FROM fact_sales
UNION ALL SELECT 'fact_sales' AS table_name, 'not_null' AS rule, 'customer_key' AS column_name, CAST(coalesce(sum(CASE WHEN customer_key IS NULL THEN 1 ELSE 0 END), 0) AS BIGINT) AS violations FROM fact_sales
UNION ALL SELECT 'fact_sales' AS table_name, 'not_null' AS rule, 'product_key' AS column_name, CAST(coalesce(sum(CASE WHEN product_key IS NULL THEN 1 ELSE 0 END), 0) AS BIGINT) AS violations FROM fact_sales
UNION ALL SELECT 'fact_sales' AS table_name, 'not_null' AS rule, 'profit_missing_flag' AS column_name, CAST(coalesce(sum(CASE WHEN profit_missing_flag IS NULL THEN 1 ELSE 0 END), 0) AS BIGINT) AS violations FROM fact_sales
UNION ALL SELECT 'fact_sales' AS table_name, 'not_null' AS rule, 'extreme_loss_flag' AS column_name, CAST(coalesce(sum(CASE WHEN extreme_loss_flag IS NULL THEN 1 ELSE 0 END), 0) AS BIGINT) AS violations FROM fact_sales
UNION ALL SELECT 'fact_sales', 'unique', 'sales_key', CAST(coalesce(sum(n), 0) AS BIGINT) FROM (SELECT count(*) AS n FROM fact_sales WHERE sales_key IS NOT NULL GROUP BY sales_key HAVING count(*) > 1) d
UNION ALL SELECT 'staging_sales', 'max_length', 'order_id', CAST(coalesce(sum(CASE WHEN length(order_id) > 50 THEN 1 ELSE 0 END), 0) AS BIGINT) FROM stg
UNION ALL SELECT 'staging_sales', 'max_length', 'ship_mode', CAST(coalesce(sum(CASE WHEN length(ship_mode) > 50 THEN 1 ELSE 0 END), 0) AS BIGINT) FROM stg
UNION ALL SELECT 'staging_sales', 'max_length', 'customer_id', CAST(coalesce(sum(CASE WHEN length(customer_id) > 50 THEN 1 ELSE 0 END), 0) AS BIGINT) FROM stg
UNION ALL SELECT 'staging_sales', 'max_length', 'customer_name', CAST(coalesce(sum(CASE WHEN length(customer_name) > 100 THEN 1 ELSE 0 END), 0) AS BIGINT) FROM stg
UNION ALL SELECT 'staging_sales', 'max_length', 'segment', CAST(coalesce(sum(CASE WHEN length(segment) > 50 THEN 1 ELSE 0 END), 0) AS BIGINT) FROM stg
UNION ALL SELECT 'staging_sales', 'max_length', 'country', CAST(coalesce(sum(CASE WHEN length(country) > 50 THEN 1 ELSE 0 END), 0) AS BIGINT) FROM stg
UNION ALL SELECT 'staging_sales', 'max_length', 'city', CAST(coalesce(sum(CASE WHEN length(city) > 50 THEN 1 ELSE 0 END), 0) AS BIGINT) FROM stg
UNION ALL SELECT 'staging_sales', 'max_length', 'state', CAST(coalesce(sum(CASE WHEN length(state) > 50 THEN 1 ELSE 0 END), 0) AS BIGINT) FROM stg
UNION ALL SELECT 'staging_sales', 'max_length', 'postal_code', CAST(coalesce(sum(CASE WHEN length(postal_code) > 50 THEN 1 ELSE 0 END), 0) AS BIGINT) FROM stg
UNION ALL SELECT 'staging_sales', 'max_length', 'region', CAST(coalesce(sum(CASE WHEN length(region) > 50 THEN 1 ELSE 0 END), 0) AS BIGINT) FROM stg
UNION ALL SELECT 'staging_sales', 'max_length', 'product_id', CAST(coalesce(sum(CASE WHEN length(product_id) > 50 THEN 1 ELSE 0 END), 0) AS BIGINT) FROM stg
UNION ALL SELECT 'staging_sales', 'max_length', 'category', CAST(coalesce(sum(CASE WHEN length(category) > 50 THEN 1 ELSE 0 END), 0) AS BIGINT) FROM stg
UNION ALL SELECT 'staging_sales', 'max_length', 'sub_category', CAST(coalesce(sum(CASE WHEN length(sub_category) > 50 THEN 1 ELSE 0 END), 0) AS BIGINT) FROM stg
UNION ALL SELECT 'staging_sales', 'max_length', 'product_name', CAST(coalesce(sum(CASE WHEN length(product_name) > 200 THEN 1 ELSE 0 END), 0) AS BIGINT) FROM stg
