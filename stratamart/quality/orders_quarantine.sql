-- The order rows that break a rule, with the rules that they break.
WITH judged AS (
    SELECT *, concat_ws(',',
        if(order_id IS NULL, 'null_order_id', NULL),
        if(count(order_id) OVER (PARTITION BY run_id, order_id) > 1, 'repeated_order_id', NULL),
        if(EXISTS (SELECT 1 FROM stored_dim_customer WHERE id = customer_id)
            OR EXISTS (SELECT 1 FROM customer_feed c WHERE id = customer_id AND c.run_id <= o.run_id),
            NULL, 'unknown_customer'),
        if(delivered_on < datetime_order_placed, 'delivered_before_placed', NULL)) AS reasons
    FROM order_feed o
)
SELECT * FROM judged WHERE reasons != ''
