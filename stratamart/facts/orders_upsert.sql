-- The stored orders after a merge of the feed's last reports by order id.
WITH kept AS (
    SELECT * FROM order_feed WHERE order_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY run_id DESC, customer_id DESC, item_id DESC,
        item_name DESC, delivered_on DESC, datetime_order_placed DESC) = 1
)
SELECT k.*, if(f.order_id IS NULL, 'inserted', 'updated') AS merge_action
FROM kept k LEFT JOIN stored_fct_orders f ON f.order_id = k.order_id
UNION ALL
SELECT *, 'inserted' FROM order_feed WHERE order_id IS NULL
UNION ALL
SELECT order_id, customer_id, item_id, item_name, delivered_on, datetime_order_placed, run_id, 'kept'
FROM stored_fct_orders f WHERE NOT EXISTS (SELECT 1 FROM kept k WHERE k.order_id = f.order_id)
