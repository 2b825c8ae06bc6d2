SELECT CAST(coalesce(sum(CASE WHEN sales IS NULL THEN 1 ELSE 0 END), 0) AS BIGINT) AS sales_null_rows, CAST(coalesce(sum(CASE WHEN sales < 0 THEN 1 ELSE 0 END), 0) AS BIGINT) AS sales_negative_rows,
       min(sales) AS min_sales, max(sales) AS max_sales FROM fact_sales
