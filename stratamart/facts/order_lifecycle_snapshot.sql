-- One row per order with the last non-null value of each column.
WITH reports AS (
    SELECT * FROM order_feed
    UNION ALL
    SELECT order_id, customer_id, item_id, item_name, delivered_on, datetime_order_placed, run_id
    FROM stored_fct_orders WHERE run_id IN (SELECT run_id FROM etl_runs WHERE NOT is_pending)
), folded AS (
    SELECT order_id,
        first(customer_id ORDER BY customer_id IS NULL, run_id DESC, customer_id DESC) AS customer_id,
        first(item_id ORDER BY item_id IS NULL, run_id DESC, item_id DESC) AS item_id,
        first(item_name ORDER BY item_name IS NULL, run_id DESC, item_name DESC) AS item_name,
        first(delivered_on ORDER BY delivered_on IS NULL, run_id DESC, delivered_on DESC) AS delivered_on,
        first(datetime_order_placed ORDER BY datetime_order_placed IS NULL, run_id DESC, datetime_order_placed DESC)
            AS datetime_order_placed,
        count(*) AS times_sent, min(run_id) AS first_run_id, max(run_id) AS last_run_id
    FROM reports WHERE order_id IS NOT NULL GROUP BY order_id
)
SELECT order_id, customer_id, item_id, item_name, delivered_on, datetime_order_placed,
    delivered_on::DATE AS deliver_date, times_sent, first_run_id, last_run_id
FROM folded
