-- Customers with orders in a run before any that knew them.
SELECT customer_id AS id, count(*) AS early_rows, min(run_id) AS first_seen_run_id,
    min(datetime_order_placed) AS valid_from,
    (SELECT min(c.run_id) FROM customer_feed c WHERE c.id = o.customer_id) AS resolved_run_id
FROM order_feed o
WHERE customer_id IS NOT NULL
    AND NOT EXISTS (SELECT 1 FROM stored_dim_customer d WHERE d.id = o.customer_id)
    AND NOT EXISTS (SELECT 1 FROM customer_feed c WHERE c.id = o.customer_id AND c.run_id <= o.run_id)
GROUP BY customer_id
