-- Each order with its customer's last version at or before the placing time.
WITH numbered AS MATERIALIZED (
    SELECT row_number() OVER () AS row_id, * FROM order_feed
), versions AS (
    SELECT id, valid_from, state_id FROM stored_dim_customer
    UNION SELECT id, datetime_updated, state_id FROM customer_feed
)
SELECT order_id, customer_id, datetime_order_placed, run_id, valid_from, state_id,
    md5(id::VARCHAR || valid_from::VARCHAR) AS customer_sur_id
FROM numbered LEFT JOIN versions ON id = customer_id AND valid_from <= datetime_order_placed
QUALIFY row_number() OVER (PARTITION BY row_id ORDER BY valid_from DESC, state_id DESC) = 1
