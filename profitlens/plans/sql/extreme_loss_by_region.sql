SELECT region, count(*) AS extreme_loss_rows, sum(profit) AS extreme_loss_profit
FROM detail WHERE profit <= -1000.00 GROUP BY region ORDER BY extreme_loss_profit, region NULLS FIRST
