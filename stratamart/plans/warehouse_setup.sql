-- The catalog objects after set-up, with the rows that were copied into them.
SELECT 'customer' AS object_name, 8 AS column_count, true AS is_partitioned, count(*) AS row_count FROM customer_feed
UNION ALL SELECT 'orders', 8, true, count(*) FROM order_feed
UNION ALL SELECT 'dim_customer', 11, false, count(*) FROM stored_dim_customer
UNION ALL SELECT 'fct_orders', 9, true, count(*) FROM stored_fct_orders
UNION ALL SELECT 'sales_mart', 5, true, 0
UNION ALL SELECT 'sales_mart_view', 3, false, 0
