-- All order rows per day and their customer's present state.
WITH present AS (
    SELECT id AS customer_id, state_id FROM stored_dim_customer WHERE is_current
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY valid_from DESC, state_id DESC) = 1
)
SELECT delivered_on::DATE AS deliver_date, state_id, count(*) AS num_orders
FROM order_feed LEFT JOIN present USING (customer_id) GROUP BY ALL
