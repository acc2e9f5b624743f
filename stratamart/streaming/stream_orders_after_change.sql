-- Orders placed within 24 hours after an update of their customer.
SELECT DISTINCT order_id, customer_id, datetime_order_placed, datetime_updated
FROM order_feed JOIN customer_feed ON id = customer_id
WHERE order_id IS NOT NULL
    AND datetime_order_placed >= datetime_updated AND datetime_order_placed < datetime_updated + INTERVAL 24 HOURS
