-- Orders without any delivery, placed more than 72 hours before the start of the last run with rows.
WITH waiting AS (
    SELECT order_id, min(datetime_order_placed) AS placed_at,
        (SELECT max(started_at) FROM etl_runs WHERE run_id IN (SELECT run_id FROM order_feed)) AS clock
    FROM order_feed WHERE order_id IS NOT NULL GROUP BY order_id HAVING count(delivered_on) = 0
)
SELECT order_id, placed_at, (epoch_us(clock) - epoch_us(placed_at)) // 3600000000 AS hours_waiting
FROM waiting WHERE clock > placed_at + INTERVAL 72 HOURS
