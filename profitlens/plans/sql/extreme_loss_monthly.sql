SELECT year, month, count(*) AS extreme_loss_rows, sum(profit) AS extreme_loss_profit,
       count(DISTINCT order_id) AS orders_affected FROM detail WHERE profit <= -1000.00 GROUP BY year, month
