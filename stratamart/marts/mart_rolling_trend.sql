-- Every state's deliveries on each delivery day, and over the days before it.
WITH kept AS (
    SELECT * FROM order_feed WHERE order_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY run_id DESC, customer_id DESC, item_id DESC,
        item_name DESC, delivered_on DESC, datetime_order_placed DESC) = 1
), states AS (
    SELECT id AS customer_id, state_id FROM customer_feed
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY datetime_updated DESC, state_id DESC) = 1
), located AS (
    SELECT * FROM kept LEFT JOIN states USING (customer_id)
), sales AS (
    SELECT state_id, delivered_on::DATE AS sold_on, count(*) AS orders
    FROM located WHERE delivered_on IS NOT NULL GROUP BY ALL
), looking_back AS (
    SELECT state_id, deliver_date, deliver_date - sold_on AS age, orders
    FROM (SELECT state_id, unnest((SELECT list(DISTINCT sold_on) FROM sales)) AS deliver_date FROM state_codes)
    LEFT JOIN sales USING (state_id)
)
SELECT state_id, deliver_date, sum(if(age = 0, orders, 0))::BIGINT AS num_orders,
    sum(if(age BETWEEN 0 AND 6, orders, 0))::BIGINT AS orders_7d,
    sum(if(age = 7, orders, 0))::BIGINT AS orders_week_before, sum(if(age >= 0, orders, 0))::BIGINT AS running_total
FROM looking_back GROUP BY ALL
