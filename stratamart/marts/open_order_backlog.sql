-- Orders placed, delivered and still open per state and day with activity.
WITH kept AS (
    SELECT * FROM order_feed WHERE order_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY run_id DESC, customer_id DESC, item_id DESC,
        item_name DESC, delivered_on DESC, datetime_order_placed DESC) = 1
), states AS (
    SELECT id AS customer_id, state_id FROM customer_feed
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY datetime_updated DESC, state_id DESC) = 1
), located AS (
    SELECT * FROM kept LEFT JOIN states USING (customer_id)
), spans AS (
    SELECT state_id, datetime_order_placed::DATE AS placed, delivered_on::DATE AS delivered
    FROM located WHERE datetime_order_placed IS NOT NULL AND (delivered_on < datetime_order_placed) IS NOT TRUE
), days AS (
    SELECT state_id, placed AS activity_date FROM spans
    UNION SELECT state_id, delivered FROM spans WHERE delivered IS NOT NULL
)
SELECT d.state_id, activity_date, count(*) FILTER (placed = activity_date) AS placed_count,
    count(*) FILTER (delivered = activity_date) AS delivered_count,
    count(*) FILTER (placed <= activity_date AND (delivered IS NULL OR delivered > activity_date)) AS open_count
FROM days d JOIN spans s ON s.state_id IS NOT DISTINCT FROM d.state_id GROUP BY ALL
