, c AS (SELECT customer_id, min(order_date) AS first_day FROM detail GROUP BY customer_id)
SELECT CAST(year(c.first_day) AS INTEGER) AS cohort_year, CAST(month(c.first_day) AS INTEGER) AS cohort_month, d.year, d.month,
       count(DISTINCT d.customer_id) AS customers, sum(d.sales) AS total_sales, sum(d.profit) AS total_profit
FROM detail d JOIN c ON d.customer_id = c.customer_id
GROUP BY cohort_year, cohort_month, d.year, d.month
