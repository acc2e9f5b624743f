-- Each order once, per day and its customer's newest known state.
WITH kept AS (
    SELECT * FROM order_feed WHERE order_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY run_id DESC, customer_id DESC, item_id DESC,
        item_name DESC, delivered_on DESC, datetime_order_placed DESC) = 1
), candidates AS (
    SELECT id, state_id, datetime_updated, run_id, true AS from_feed FROM customer_feed
    UNION ALL SELECT id, state_id, datetime_updated, run_id, false FROM stored_dim_customer WHERE is_current
), winners AS (
    SELECT id, state_id FROM candidates WHERE state_id IS NOT NULL AND datetime_updated IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY id
        ORDER BY datetime_updated DESC, from_feed DESC, run_id DESC, state_id DESC) = 1
)
SELECT delivered_on::DATE AS deliver_date, state_id, count(*) AS num_orders
FROM kept JOIN winners ON id = customer_id GROUP BY ALL
