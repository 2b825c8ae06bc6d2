SELECT (SELECT count(*) FROM stg) AS staging_rows, (SELECT count(*) FROM fact_sales) AS fact_rows
