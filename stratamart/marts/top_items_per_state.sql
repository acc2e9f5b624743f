-- The five item names with the most distinct orders in each state.
WITH named AS (
    SELECT order_id, lower(trim(item_name, ' ')) AS item_name,
        (SELECT max(state_id) FROM stored_dim_customer d WHERE d.customer_sur_id = f.customer_sur_id) AS state_id
    FROM stored_fct_orders f WHERE order_id IS NOT NULL
), counted AS (
    SELECT state_id, item_name, count(DISTINCT order_id) AS num_orders FROM named WHERE item_name != '' GROUP BY ALL
)
SELECT state_id, (row_number() OVER (PARTITION BY state_id ORDER BY num_orders DESC, item_name))::INT AS item_rank,
    item_name, num_orders
FROM counted QUALIFY item_rank <= 5
