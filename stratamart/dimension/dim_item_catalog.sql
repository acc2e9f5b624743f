-- Each item with its most frequent name.
WITH orders AS (
    SELECT item_id, nullif(lower(trim(item_name, ' ')), '') AS name, datetime_order_placed,
        count(name) OVER (PARTITION BY item_id, name) AS uses
    FROM (SELECT * FROM order_feed UNION ALL BY NAME SELECT * FROM stored_fct_orders) WHERE item_id IS NOT NULL
)
SELECT item_id, first(name ORDER BY uses DESC, name) AS item_name, count(DISTINCT name) AS name_count,
    count(*) AS order_rows, min(datetime_order_placed) AS first_placed, max(datetime_order_placed) AS last_placed
FROM orders GROUP BY item_id
