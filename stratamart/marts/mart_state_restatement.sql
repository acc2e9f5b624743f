-- Facts per day and state, by their key's state and by their customer's present one.
WITH present AS (
    SELECT id AS customer_id, state_id FROM stored_dim_customer WHERE is_current
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY valid_from DESC, state_id DESC) = 1
), sides AS (
    SELECT delivered_on, true AS is_loaded,
        (SELECT max(state_id) FROM stored_dim_customer d WHERE d.customer_sur_id = f.customer_sur_id) AS state_id
    FROM stored_fct_orders f
    UNION ALL SELECT delivered_on, false, state_id FROM stored_fct_orders LEFT JOIN present USING (customer_id)
)
SELECT delivered_on::DATE AS deliver_date, state_id, count(*) FILTER (is_loaded) AS orders_as_loaded,
    count(*) FILTER (NOT is_loaded) AS orders_as_now, orders_as_now - orders_as_loaded AS difference
FROM sides GROUP BY deliver_date, state_id
