SELECT CAST(coalesce(sum(CASE WHEN profit IS NULL THEN 1 ELSE 0 END), 0) AS BIGINT) AS profit_null_rows FROM fact_sales
