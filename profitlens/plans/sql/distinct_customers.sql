SELECT count(DISTINCT customer_id) AS distinct_customer_ids_in_staging FROM stg
