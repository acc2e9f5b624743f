-- Delivered orders and distinct buyers at five grains.
WITH kept AS (
    SELECT * FROM order_feed WHERE order_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY run_id DESC, customer_id DESC, item_id DESC,
        item_name DESC, delivered_on DESC, datetime_order_placed DESC) = 1
), states AS (
    SELECT id AS customer_id, state_id FROM customer_feed
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY datetime_updated DESC, state_id DESC) = 1
), located AS (
    SELECT * FROM kept LEFT JOIN states USING (customer_id)
), delivered AS (
    SELECT customer_id, coalesce(s.state_id, 'unknown') AS state_id, coalesce(region_name, 'unknown') AS region_name,
        date_trunc('week', delivered_on)::DATE AS week_start
    FROM located l LEFT JOIN state_codes s ON s.state_id = l.state_id WHERE delivered_on IS NOT NULL
)
SELECT CASE grouping(region_name, state_id, week_start)
        WHEN 0 THEN 'state_week' WHEN 1 THEN 'state' WHEN 2 THEN 'region_week' WHEN 3 THEN 'region' ELSE 'total'
    END AS grain,
    region_name, state_id, week_start, count(*) AS num_orders, count(DISTINCT customer_id) AS buyer_count
FROM delivered
GROUP BY GROUPING SETS (
    (region_name, state_id, week_start), (region_name, state_id), (region_name, week_start), (region_name), ()
)
HAVING count(*) > 0
