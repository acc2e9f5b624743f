-- Each report adds an order to its cell, and the order's next report takes it out again.
WITH reports AS (
    SELECT * FROM order_feed WHERE order_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY run_id, order_id
        ORDER BY customer_id DESC, item_id DESC, item_name DESC, delivered_on DESC) = 1
), states AS (
    SELECT id AS customer_id, state_id FROM customer_feed
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY datetime_updated DESC, state_id DESC) = 1
), cells AS (
    SELECT run_id, lead(run_id) OVER (PARTITION BY order_id ORDER BY run_id) AS next_run_id,
        delivered_on::DATE AS deliver_date, state_id
    FROM reports LEFT JOIN states USING (customer_id)
), changes AS (
    SELECT run_id, deliver_date, state_id, 1 AS change FROM cells
    UNION ALL SELECT next_run_id, deliver_date, state_id, -1 FROM cells WHERE next_run_id IS NOT NULL
)
SELECT run_id, deliver_date, state_id, sum(change)::BIGINT AS delta,
    (sum(sum(change)) OVER (PARTITION BY deliver_date, state_id ORDER BY run_id))::BIGINT AS num_orders
FROM changes GROUP BY run_id, deliver_date, state_id HAVING sum(change) != 0
