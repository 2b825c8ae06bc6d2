-- standalone
WITH a AS (SELECT make_timestamp(CAST(floor(epoch(ingested_at) / 3600) * 3600 * 1000000 AS BIGINT)) AS window_start,
                  DATE '1970-01-01' + CAST(floor(epoch(ingested_at) / 86400) AS INTEGER) AS arrival_day,
                  greatest(order_date, ship_date) AS ref, sales FROM order_lines)
SELECT window_start, count(*) AS arrivals, CAST(coalesce(sum(CASE WHEN arrival_day - ref > 30 THEN 1 ELSE 0 END), 0) AS BIGINT) AS late_rows, sum(sales) AS total_sales
FROM a GROUP BY window_start
