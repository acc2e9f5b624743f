-- Each order's last report, keyed to its customer's newest row.
WITH kept AS (
    SELECT * FROM order_feed WHERE order_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY run_id DESC, customer_id DESC, item_id DESC,
        item_name DESC, delivered_on DESC, datetime_order_placed DESC) = 1
), newest AS (
    SELECT *, md5(id::VARCHAR || datetime_updated::VARCHAR) AS customer_sur_id
    FROM customer_feed WHERE id IS NOT NULL AND datetime_updated IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY datetime_updated DESC, run_id DESC, first_name DESC,
        last_name DESC, state_id DESC, datetime_created DESC) = 1
)
SELECT order_id, customer_id, item_id, item_name, delivered_on, datetime_order_placed, customer_sur_id
FROM kept LEFT JOIN newest ON id = customer_id
