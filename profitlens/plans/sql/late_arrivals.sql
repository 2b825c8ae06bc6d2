-- standalone
WITH a AS (SELECT DATE '1970-01-01' + CAST(floor(epoch(ingested_at) / 86400) AS INTEGER) AS arrival_day,
                  greatest(order_date, ship_date) AS ref FROM order_lines)
SELECT CAST(year(arrival_day) AS INTEGER) AS year, CAST(month(arrival_day) AS INTEGER) AS month, count(*) AS arrivals,
       CAST(coalesce(sum(CASE WHEN arrival_day - ref > 30 THEN 1 ELSE 0 END), 0) AS BIGINT) AS late_rows, CAST(max(arrival_day - ref) AS INTEGER) AS max_delay_days
FROM a GROUP BY ALL
