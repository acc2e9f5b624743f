-- Neighbouring versions of a customer with different valid state codes.
WITH pooled AS (
    SELECT id, valid_from, upper(trim(state_id, ' ')) AS code FROM stored_dim_customer
    UNION ALL SELECT id, datetime_updated, upper(trim(state_id, ' ')) FROM customer_feed
), steps AS (
    SELECT id, valid_from, max(code) AS to_state, lag(max(code)) OVER (PARTITION BY id ORDER BY valid_from)
        AS from_state
    FROM pooled WHERE id IS NOT NULL AND valid_from IS NOT NULL AND code IN (SELECT state_id FROM state_codes)
    GROUP BY id, valid_from
)
SELECT from_state, to_state, count(*) AS move_count, count(DISTINCT id) AS customer_count, max(valid_from) AS last_moved
FROM steps WHERE from_state != to_state GROUP BY ALL
