, pp AS (SELECT max(category) AS category, max(sub_category) AS sub_category, product_id, max(product_name) AS product_name,
       count(DISTINCT order_id) AS order_count, CAST(sum(quantity) AS BIGINT) AS total_quantity, sum(sales) AS total_sales, sum(profit) AS total_profit,
       CAST((CAST((sum(profit)) * 100 AS HUGEINT) * 1000000) // NULLIF(CAST((sum(sales)) * 100 AS HUGEINT), 0) AS DECIMAL(31,0)) * CAST(0.000001 AS DECIMAL(7,6)) AS profit_margin_pct, CAST((CAST((sum(discount)) * 1000 AS HUGEINT) * 1000000) // NULLIF(CAST(count(discount) AS HUGEINT) * 1000, 0) AS DECIMAL(31,0)) * CAST(0.000001 AS DECIMAL(7,6)) AS avg_discount,
       CAST(coalesce(sum(CASE WHEN profit < 0 THEN 1 ELSE 0 END), 0) AS BIGINT) AS loss_line_count
FROM detail GROUP BY product_id)
SELECT product_id, product_name, category, sub_category, total_sales, total_profit, profit_margin_pct, loss_line_count
FROM pp WHERE total_profit IS NOT NULL ORDER BY total_profit, product_id LIMIT 20
