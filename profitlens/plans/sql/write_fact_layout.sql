SELECT *, CAST(order_date_key // 10000 AS INTEGER) AS order_year FROM fact_sales
