-- standalone
WITH c AS (
  SELECT row_id AS src_row_id,
         TRY_CAST(row_id AS INTEGER) AS row_id, order_id,
         try_strptime(order_date, '%-m/%-d/%Y')::DATE AS order_date, try_strptime(ship_date, '%-m/%-d/%Y')::DATE AS ship_date,
         ship_mode, customer_id, customer_name, segment, country, city, state,
         CAST(postal_code AS VARCHAR) AS postal_code, region, product_id, category, sub_category, product_name,
         TRY_CAST(sales AS DECIMAL(12,2)) AS sales, TRY_CAST(quantity AS INTEGER) AS quantity,
         TRY_CAST(discount AS DECIMAL(6,3)) AS discount, TRY_CAST(profit AS DECIMAL(12,2)) AS profit,
         imported_lines.order_date AS od_text, imported_lines.ship_date AS sd_text,
         imported_lines.sales AS s_src, imported_lines.quantity AS q_src, imported_lines.discount AS d_src, imported_lines.profit AS p_src
  FROM imported_lines)
SELECT row_id, order_id, order_date, ship_date, ship_mode, customer_id, customer_name, segment, country, city, state, postal_code, region, product_id, category, sub_category, product_name, sales, quantity, discount, profit FROM c
WHERE (od_text IS NULL OR order_date IS NOT NULL) AND (sd_text IS NULL OR ship_date IS NOT NULL)
  AND (src_row_id IS NULL OR row_id IS NOT NULL) AND (s_src IS NULL OR sales IS NOT NULL)
  AND (q_src IS NULL OR quantity IS NOT NULL) AND (d_src IS NULL OR discount IS NOT NULL) AND (p_src IS NULL OR profit IS NOT NULL)
