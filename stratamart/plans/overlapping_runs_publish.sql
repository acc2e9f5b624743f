-- The warehouse holds every version and order that each run sent, keyed as if the runs had come one after another.
WITH sent AS (
    SELECT run_id, id, datetime_updated AS valid_from, state_id FROM customer_feed
), versions AS (
    SELECT id, valid_from, run_id, state_id, run_id AS known_since FROM sent
    UNION ALL SELECT id, valid_from, run_id, state_id, '' FROM stored_dim_customer
), newest AS (
    SELECT DISTINCT ON (buyers.run_id, id) buyers.run_id, id, valid_from, state_id
    FROM (SELECT DISTINCT run_id, customer_id FROM order_feed) AS buyers
    JOIN versions ON id = customer_id AND known_since <= buyers.run_id AND valid_from IS NOT NULL
    ORDER BY valid_from DESC, versions.run_id DESC, state_id DESC
), keyed AS (
    SELECT run_id, id AS customer_id, state_id, coalesce(stored_key, md5(id::VARCHAR || valid_from::VARCHAR)) AS key
    FROM newest LEFT JOIN (
        SELECT id, valid_from, max(customer_sur_id) AS stored_key FROM stored_dim_customer GROUP BY ALL
    ) USING (id, valid_from)
), pooled AS (
    SELECT run_id, id, valid_from FROM sent
    UNION ALL BY NAME
    SELECT run_id, true AS is_order, key, (delivered_on::DATE, state_id) AS cell
    FROM order_feed LEFT JOIN keyed USING (run_id, customer_id)
)
SELECT run_id,
    count(DISTINCT (id, valid_from)) FILTER (id IS NOT NULL AND valid_from IS NOT NULL) AS versions_sent,
    versions_sent AS versions_stored, count(is_order) AS orders_sent, orders_sent AS facts_stored,
    coalesce(sum(('0x' || left(md5(key), 6))::BIGINT), 0)::BIGINT AS key_checksum,
    count(DISTINCT cell) FILTER (is_order) AS mart_rows
FROM pooled GROUP BY run_id
