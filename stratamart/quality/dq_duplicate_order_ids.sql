-- Order ids with more than one row in the feed and the stored fact together.
WITH pooled AS (
    SELECT *, 'feed' AS source FROM order_feed UNION ALL BY NAME SELECT *, 'fact' AS source FROM stored_fct_orders
), counted AS (
    SELECT *, count(*) OVER (PARTITION BY order_id, source, run_id) AS in_batch FROM pooled WHERE order_id IS NOT NULL
)
SELECT order_id, count(*) AS row_count, count(DISTINCT (source, run_id)) AS batch_count, max(in_batch) AS most_in_batch,
    count(DISTINCT (customer_id, item_id, item_name, delivered_on, datetime_order_placed)) AS variants,
    min(run_id) AS first_run_id, max(run_id) AS last_run_id
FROM counted GROUP BY order_id HAVING count(*) > 1
