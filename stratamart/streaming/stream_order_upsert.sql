-- Each order as its latest run reported it.
SELECT * FROM order_feed WHERE order_id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY run_id DESC, customer_id DESC, item_id DESC,
    item_name DESC, delivered_on DESC, datetime_order_placed DESC) = 1
