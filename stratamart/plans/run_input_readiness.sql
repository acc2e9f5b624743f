-- The extracted and stored rows of each pending run.
WITH counted AS (
    SELECT run_id,
        (SELECT count(*) FROM customer_feed t WHERE t.run_id = r.run_id) AS customer_rows,
        (SELECT count(*) FROM order_feed t WHERE t.run_id = r.run_id) AS order_rows,
        (SELECT count(*) FROM stored_fct_orders t WHERE t.run_id = r.run_id) AS stored_fact_rows
    FROM etl_runs r WHERE is_pending
)
SELECT *,
    CASE WHEN customer_rows = 0 AND order_rows = 0 THEN 'customer,orders'
         WHEN customer_rows = 0 THEN 'customer'
         WHEN order_rows = 0 THEN 'orders' END AS missing_inputs,
    customer_rows > 0 AND order_rows > 0 AS is_ready
FROM counted
