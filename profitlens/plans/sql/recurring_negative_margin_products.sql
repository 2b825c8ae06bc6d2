, monthly AS (SELECT product_id, year, month, sum(profit) AS profit, coalesce((sum(profit) < 0 AND sum(sales) > 0) OR (sum(profit) > 0 AND sum(sales) < 0), false) AS negative
              FROM detail GROUP BY ALL),
placed AS (SELECT *, row_number() OVER (PARTITION BY product_id ORDER BY year, month)
                     - row_number() OVER (PARTITION BY product_id, negative ORDER BY year, month) AS run FROM monthly),
runs AS (SELECT product_id, max(n) AS longest_run FROM (SELECT product_id, run, count(*) AS n FROM placed WHERE negative GROUP BY ALL) GROUP BY ALL),
totals AS (SELECT product_id, count(*) AS active_months, count(*) FILTER (negative) AS negative_months, sum(profit) FILTER (negative) AS negative_months_profit
           FROM monthly GROUP BY ALL)
SELECT product_id, category, sub_category, product_name, active_months, negative_months, longest_run, negative_months_profit
FROM totals JOIN runs USING (product_id) JOIN dim_product USING (product_id) WHERE negative_months >= 2
