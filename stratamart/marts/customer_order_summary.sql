-- Counts, dates, the longest pause and the favourite item of each customer.
WITH kept AS (
    SELECT * FROM order_feed WHERE order_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY run_id DESC, customer_id DESC, item_id DESC,
        item_name DESC, delivered_on DESC, datetime_order_placed DESC) = 1
), pauses AS (
    SELECT customer_id, datetime_order_placed::DATE
        - lag(datetime_order_placed::DATE) OVER (PARTITION BY customer_id ORDER BY datetime_order_placed) AS pause
    FROM kept
), items AS (
    SELECT customer_id, item_id, count(*) AS orders FROM kept WHERE item_id IS NOT NULL GROUP BY ALL
)
SELECT customer_id, count(*) AS num_orders, count(*) - count(delivered_on) AS undelivered_count,
    min(datetime_order_placed) AS first_placed, max(datetime_order_placed) AS last_placed,
    count(DISTINCT datetime_order_placed::DATE) AS active_days,
    (SELECT max(pause)::INT FROM pauses p WHERE p.customer_id = k.customer_id AND pause > 0) AS longest_pause_days,
    (SELECT first(item_id ORDER BY orders DESC, item_id) FROM items i WHERE i.customer_id = k.customer_id)
        AS top_item_id
FROM kept k WHERE customer_id IS NOT NULL GROUP BY customer_id
