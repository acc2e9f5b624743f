-- The newest run's orders per state of each open version and day.
SELECT state_id, delivered_on::DATE AS delivery_date, count(*) AS num_orders
FROM order_feed o LEFT JOIN stored_dim_customer ON id = customer_id AND is_current
WHERE o.run_id = (SELECT max(run_id) FROM order_feed) GROUP BY ALL
