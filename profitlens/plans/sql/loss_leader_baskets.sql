, lines AS (SELECT order_id, product_id, product_name, profit FROM detail WHERE order_id IS NOT NULL),
losing AS (SELECT product_id, any_value(product_name) AS product_name, sum(profit) AS product_profit FROM lines GROUP BY product_id HAVING sum(profit) < 0),
pairs AS (SELECT DISTINCT order_id, product_id FROM lines SEMI JOIN losing USING (product_id)),
baskets AS (SELECT p.order_id, p.product_id, coalesce(sum(l.profit) FILTER (l.product_id <> p.product_id), 0) AS others, coalesce(sum(l.profit), 0) AS total
            FROM pairs p JOIN lines l ON p.order_id = l.order_id GROUP BY ALL)
SELECT product_id, product_name, count(*), any_value(product_profit), sum(others), count(*) FILTER (total > 0)
FROM baskets JOIN losing USING (product_id) GROUP BY product_id, product_name
