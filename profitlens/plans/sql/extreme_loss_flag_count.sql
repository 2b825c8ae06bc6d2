SELECT CAST(coalesce(sum(CASE WHEN extreme_loss_flag = 1 THEN 1 ELSE 0 END), 0) AS BIGINT) AS extreme_loss_rows FROM fact_sales
