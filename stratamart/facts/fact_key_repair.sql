-- Facts whose key the dimension lacks, with the key of the version in force when they were loaded.
SELECT order_id, customer_id, run_id, customer_sur_id AS old_sur_id,
    (SELECT first(d.customer_sur_id ORDER BY valid_from DESC, d.customer_sur_id DESC) FROM stored_dim_customer d
     WHERE id = customer_id AND d.customer_sur_id IS NOT NULL AND valid_from <= etl_inserted) AS new_sur_id
FROM stored_fct_orders f
WHERE NOT EXISTS (SELECT 1 FROM stored_dim_customer d WHERE d.customer_sur_id = f.customer_sur_id)
