SELECT count(*) AS extreme_loss_rows, sum(profit) AS extreme_loss_profit_sum,
       sum(-profit) AS extreme_loss_abs_loss FROM fact_sales WHERE profit <= -1000.00
