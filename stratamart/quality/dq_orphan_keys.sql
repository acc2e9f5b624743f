-- Per table, pointing column and run, the values that the table pointed to lacks.
WITH pointers(table_name, column_name, run_id, value, is_known) AS (
    SELECT 'order_feed', 'customer_id', run_id, customer_id::VARCHAR,
        customer_id IN (SELECT id FROM stored_dim_customer UNION SELECT id FROM customer_feed)
    FROM order_feed
    UNION ALL
    SELECT 'stored_fct_orders', 'customer_id', run_id, customer_id::VARCHAR,
        customer_id IN (SELECT id FROM stored_dim_customer)
    FROM stored_fct_orders
    UNION ALL
    SELECT 'stored_fct_orders', 'customer_sur_id', run_id, customer_sur_id,
        customer_sur_id IN (SELECT customer_sur_id FROM stored_dim_customer)
    FROM stored_fct_orders
    UNION ALL
    SELECT 'customer_feed', 'state_id', run_id, state_id, state_id IN (SELECT state_id FROM state_codes)
    FROM customer_feed
    UNION ALL
    SELECT 'stored_dim_customer', 'state_id', run_id, state_id, state_id IN (SELECT state_id FROM state_codes)
    FROM stored_dim_customer
)
SELECT table_name, column_name, run_id, count(*) AS row_count, count(*) - count(value) AS null_count,
    count(value) FILTER (is_known IS NOT TRUE) AS orphan_rows,
    count(DISTINCT value) FILTER (is_known IS NOT TRUE) AS orphan_values, orphan_rows = 0 AS success
FROM pointers GROUP BY table_name, column_name, run_id
