-- The orders whose customer had no state in their run, with the first run that has one, and that state.
WITH candidates AS (
    SELECT * FROM (
        SELECT id, datetime_updated, state_id, '' AS known_since FROM stored_dim_customer WHERE is_current
        UNION ALL SELECT id, datetime_updated, state_id, run_id FROM customer_feed
    ) WHERE state_id IS NOT NULL AND datetime_updated IS NOT NULL
), first_known AS (
    SELECT DISTINCT ON (id) id AS customer_id, known_since, state_id FROM candidates
    ORDER BY known_since, datetime_updated DESC, state_id DESC
)
SELECT order_feed.*, known_since AS released_run_id, state_id
FROM order_feed LEFT JOIN first_known USING (customer_id)
WHERE known_since IS NULL OR known_since > run_id
