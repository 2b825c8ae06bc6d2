SELECT segment, count(*) AS extreme_loss_rows, sum(profit) AS extreme_loss_profit
FROM detail WHERE profit <= -1000.00 GROUP BY segment ORDER BY extreme_loss_profit, segment NULLS FIRST
