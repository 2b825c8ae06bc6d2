, l AS (SELECT product_id, -sum(profit) AS loss FROM detail WHERE profit < 0 GROUP BY product_id HAVING -sum(profit) > 0),
r AS (SELECT product_id, loss, row_number() OVER (ORDER BY loss DESC, product_id) AS loss_rank,
             sum(loss) OVER (ORDER BY loss DESC, product_id ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS cum,
             sum(loss) OVER () AS total FROM l)
SELECT product_id, loss, loss_rank, CAST((CAST((cum) * 100 AS HUGEINT) * 1000000) // NULLIF(CAST((total) * 100 AS HUGEINT), 0) AS DECIMAL(31,0)) * CAST(0.000001 AS DECIMAL(7,6)) AS cumulative_loss_share FROM r
