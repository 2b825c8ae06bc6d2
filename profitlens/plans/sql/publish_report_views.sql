, v1 AS (SELECT * FROM detail), v2 AS (SELECT year, month, max(month_name) AS month_name, count(DISTINCT order_id) AS order_count,
       count(DISTINCT customer_key) AS customer_count, sum(sales) AS total_sales, sum(profit) AS total_profit, CAST(sum(quantity) AS BIGINT) AS total_quantity,
       CAST((CAST((sum(profit)) * 100 AS HUGEINT) * 1000000) // NULLIF(CAST((sum(sales)) * 100 AS HUGEINT), 0) AS DECIMAL(31,0)) * CAST(0.000001 AS DECIMAL(7,6)) AS profit_margin_pct,
       CAST((CAST((sum(discount)) * 1000 AS HUGEINT) * 1000000) // NULLIF(CAST(count(discount) AS HUGEINT) * 1000, 0) AS DECIMAL(31,0)) * CAST(0.000001 AS DECIMAL(7,6)) AS avg_discount,
       CAST(coalesce(sum(CASE WHEN profit_missing_flag = 1 THEN 1 ELSE 0 END), 0) AS BIGINT) AS profit_missing_lines,
       CAST(coalesce(sum(CASE WHEN extreme_loss_flag = 1 THEN 1 ELSE 0 END), 0) AS BIGINT) AS extreme_loss_lines
FROM detail GROUP BY year, month),
v4 AS (SELECT year, month, max(month_name) AS month_name, region, count(DISTINCT order_id) AS order_count,
       sum(sales) AS total_sales, sum(profit) AS total_profit, CAST(sum(quantity) AS BIGINT) AS total_quantity, CAST((CAST((sum(profit)) * 100 AS HUGEINT) * 1000000) // NULLIF(CAST((sum(sales)) * 100 AS HUGEINT), 0) AS DECIMAL(31,0)) * CAST(0.000001 AS DECIMAL(7,6)) AS profit_margin_pct
FROM detail GROUP BY year, month, region), v5 AS (SELECT max(category) AS category, max(sub_category) AS sub_category, product_id, max(product_name) AS product_name,
       count(DISTINCT order_id) AS order_count, CAST(sum(quantity) AS BIGINT) AS total_quantity, sum(sales) AS total_sales, sum(profit) AS total_profit,
       CAST((CAST((sum(profit)) * 100 AS HUGEINT) * 1000000) // NULLIF(CAST((sum(sales)) * 100 AS HUGEINT), 0) AS DECIMAL(31,0)) * CAST(0.000001 AS DECIMAL(7,6)) AS profit_margin_pct, CAST((CAST((sum(discount)) * 1000 AS HUGEINT) * 1000000) // NULLIF(CAST(count(discount) AS HUGEINT) * 1000, 0) AS DECIMAL(31,0)) * CAST(0.000001 AS DECIMAL(7,6)) AS avg_discount,
       CAST(coalesce(sum(CASE WHEN profit < 0 THEN 1 ELSE 0 END), 0) AS BIGINT) AS loss_line_count
FROM detail GROUP BY product_id), v6 AS (SELECT customer_id, customer_name, segment, region, state, city, count(DISTINCT order_id) AS order_count,
       sum(sales) AS total_sales, sum(profit) AS total_profit, CAST(sum(quantity) AS BIGINT) AS total_quantity, CAST((CAST((sum(profit)) * 100 AS HUGEINT) * 1000000) // NULLIF(CAST((sum(sales)) * 100 AS HUGEINT), 0) AS DECIMAL(31,0)) * CAST(0.000001 AS DECIMAL(7,6)) AS profit_margin_pct,
       max(order_date) AS last_order_date
FROM detail GROUP BY customer_id, customer_name, segment, region, state, city), v7 AS (SELECT sales_key, order_id, sales, profit, discount, quantity, margin_pct, order_date, year, month,
       customer_name, segment, region, state, city, category, sub_category, product_name
FROM detail WHERE profit <= -1000.00)
SELECT 'vw_sales_detail' AS view_name, count(*) AS row_count FROM v1
UNION ALL SELECT 'vw_sales_summary_monthly', count(*) FROM v2
UNION ALL SELECT 'vw_sales_summary_monthly_mom', count(*) FROM v2
UNION ALL SELECT 'vw_regional_sales_monthly', count(*) FROM v4
UNION ALL SELECT 'vw_product_performance', count(*) FROM v5
UNION ALL SELECT 'vw_customer_sales', count(*) FROM v6
UNION ALL SELECT 'vw_extreme_loss_transactions', count(*) FROM v7
