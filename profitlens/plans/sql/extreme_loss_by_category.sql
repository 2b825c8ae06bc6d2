SELECT category, sub_category, count(*) AS extreme_loss_rows, sum(profit) AS extreme_loss_profit
FROM detail WHERE profit <= -1000.00 GROUP BY category, sub_category ORDER BY extreme_loss_profit, category NULLS FIRST, sub_category NULLS FIRST
