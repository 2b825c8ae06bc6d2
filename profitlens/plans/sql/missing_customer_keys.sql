SELECT count(*) AS missing_customer_keys FROM stg s
WHERE NOT EXISTS (SELECT 1 FROM dim_customer c WHERE c.customer_id = s.customer_id)
