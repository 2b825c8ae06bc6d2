SELECT count(*) AS missing_product_keys FROM stg s
WHERE NOT EXISTS (SELECT 1 FROM dim_product p WHERE p.product_id = s.product_id)
