-- Each run's report of an order beside that of the nearest earlier run.
WITH reports AS (
    SELECT * FROM order_feed WHERE order_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY order_id, run_id ORDER BY customer_id DESC, item_id DESC, item_name DESC,
        delivered_on DESC, datetime_order_placed DESC) = 1
), compared AS (
    SELECT a.order_id, a.run_id, b.run_id AS previous_run_id, a.delivered_on, b.delivered_on AS delivered_before,
        concat_ws(',',
            if(a.customer_id IS DISTINCT FROM b.customer_id, 'customer_id', NULL),
            if(a.item_id IS DISTINCT FROM b.item_id, 'item_id', NULL),
            if(a.item_name IS DISTINCT FROM b.item_name, 'item_name', NULL),
            if(a.delivered_on IS DISTINCT FROM b.delivered_on, 'delivered_on', NULL),
            if(a.datetime_order_placed IS DISTINCT FROM b.datetime_order_placed, 'datetime_order_placed', NULL)
        ) AS changed_columns
    FROM reports a ASOF JOIN reports b ON a.order_id = b.order_id AND a.run_id > b.run_id
)
SELECT order_id, run_id, previous_run_id,
    CASE WHEN changed_columns = '' THEN 'resent'
         WHEN changed_columns = 'delivered_on' AND delivered_before IS NULL THEN 'delivered'
         WHEN delivered_on IS NULL AND delivered_before IS NOT NULL THEN 'withdrawn'
         ELSE 'corrected'
    END AS change_kind,
    changed_columns
FROM compared
