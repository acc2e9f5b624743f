-- Rows per table and run, and per table.
WITH pooled AS (
    SELECT 'customer_feed' AS table_name, run_id FROM customer_feed
    UNION ALL SELECT 'order_feed', run_id FROM order_feed
    UNION ALL SELECT 'stored_dim_customer', run_id FROM stored_dim_customer
    UNION ALL SELECT 'stored_fct_orders', run_id FROM stored_fct_orders
), names(table_name) AS (
    VALUES ('customer_feed'), ('order_feed'), ('stored_dim_customer'), ('stored_fct_orders')
)
SELECT table_name, run_id, count(*) AS row_count, 1::BIGINT AS run_count FROM pooled GROUP BY table_name, run_id
UNION ALL
SELECT table_name, 'all', count(run_id), count(DISTINCT run_id)
FROM names LEFT JOIN pooled USING (table_name) GROUP BY table_name
