-- Each customer's orders, split at pauses of more than 30 minutes.
WITH marked AS (
    SELECT customer_id, order_id, datetime_order_placed AS placed,
        placed > lag(placed) OVER (PARTITION BY customer_id ORDER BY placed) + INTERVAL 30 MINUTES AS after_pause
    FROM order_feed WHERE order_id IS NOT NULL AND customer_id IS NOT NULL AND datetime_order_placed IS NOT NULL
), numbered AS (
    SELECT *, count(*) FILTER (after_pause) OVER (PARTITION BY customer_id ORDER BY placed) AS pauses FROM marked
)
SELECT customer_id, min(placed) AS session_start, max(placed) AS session_end, count(DISTINCT order_id) AS num_orders
FROM numbered GROUP BY customer_id, pauses
