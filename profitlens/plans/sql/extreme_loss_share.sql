, t AS (SELECT count(*) AS n, coalesce(sum(CASE WHEN profit <= -1000.00 THEN profit ELSE 0 END), 0) AS lp,
                 sum(profit) AS tp FROM fact_sales)
SELECT n AS extreme_loss_transactions, lp AS extreme_loss_profit_sum, tp AS total_profit,
       CAST((CAST((lp) * 100 AS HUGEINT) * 1000000) // NULLIF(CAST((tp) * 100 AS HUGEINT), 0) AS DECIMAL(31,0)) * CAST(0.000001 AS DECIMAL(7,6)) AS extreme_loss_as_pct_of_total_profit FROM t
