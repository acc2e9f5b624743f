-- Each order with every open version of its customer, or once without.
SELECT o.*, customer_sur_id FROM order_feed o LEFT JOIN stored_dim_customer ON id = customer_id AND is_current
