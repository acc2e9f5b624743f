-- The hundredth of each state's orders whose ids have the least MD5.
WITH kept AS (
    SELECT * FROM order_feed WHERE order_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY run_id DESC, customer_id DESC, item_id DESC,
        item_name DESC, delivered_on DESC, datetime_order_placed DESC) = 1
), states AS (
    SELECT id AS customer_id, state_id FROM customer_feed
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY datetime_updated DESC, state_id DESC) = 1
), located AS (
    SELECT * FROM kept LEFT JOIN states USING (customer_id)
), ranked AS (
    SELECT *, count(*) OVER (PARTITION BY state_id) AS n,
        row_number() OVER (PARTITION BY state_id ORDER BY md5(order_id), order_id) AS place
    FROM located
)
SELECT order_id, customer_id, state_id, n / ((n + 99) // 100) AS sample_weight
FROM ranked WHERE place <= (n + 99) // 100
