-- Nearest-rank percentiles of the lead time per state and week.
WITH kept AS (
    SELECT * FROM order_feed WHERE order_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY run_id DESC, customer_id DESC, item_id DESC,
        item_name DESC, delivered_on DESC, datetime_order_placed DESC) = 1
), states AS (
    SELECT id AS customer_id, state_id FROM customer_feed
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY datetime_updated DESC, state_id DESC) = 1
), located AS (
    SELECT * FROM kept LEFT JOIN states USING (customer_id)
), sorted AS (
    SELECT state_id, date_trunc('week', delivered_on)::DATE AS week_start, count(*) AS n,
        list_sort(list((epoch_us(delivered_on) - epoch_us(datetime_order_placed)) // 1000000)) AS times
    FROM located WHERE delivered_on >= datetime_order_placed GROUP BY ALL
)
SELECT state_id, week_start, n AS num_orders, times[(50 * n + 99) // 100] AS p50_seconds,
    times[(90 * n + 99) // 100] AS p90_seconds, times[(99 * n + 99) // 100] AS p99_seconds, times[n] AS max_seconds
FROM sorted
