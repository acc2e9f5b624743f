-- The Kaplan-Meier estimate of the days from placing to delivery, per region.
WITH kept AS (
    SELECT *, coalesce(delivered_on, (SELECT max(started_at) FROM etl_runs)) AS seen_until
    FROM order_feed WHERE order_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY run_id DESC, customer_id DESC, item_id DESC,
        item_name DESC, delivered_on DESC, datetime_order_placed DESC) = 1
), homes AS (
    SELECT id AS customer_id, first(state_id ORDER BY datetime_updated DESC, state_id DESC) AS state_id
    FROM customer_feed GROUP BY id
), days AS (
    SELECT coalesce(region_name, 'unknown') AS region_name,
        (seen_until::DATE - datetime_order_placed::DATE)::INT AS days_waited,
        count(*) AS orders, count(delivered_on) AS delivered_count
    FROM kept LEFT JOIN homes USING (customer_id) LEFT JOIN state_codes USING (state_id)
    WHERE datetime_order_placed <= seen_until GROUP BY ALL
), waiting AS (
    SELECT *, (sum(orders) OVER (PARTITION BY region_name ORDER BY days_waited DESC))::BIGINT AS waiting_count FROM days
)
SELECT region_name, days_waited, waiting_count, delivered_count,
    1 - product(1 - delivered_count / waiting_count) OVER so_far AS delivered_share
FROM waiting WINDOW so_far AS (PARTITION BY region_name ORDER BY days_waited)
