-- All stored and extracted versions, each lasting until the next.
WITH pooled AS (
    SELECT id, valid_from, false AS from_feed, run_id, first_name, last_name, state_id FROM stored_dim_customer
    UNION ALL SELECT id, datetime_updated, true, run_id, first_name, last_name, state_id FROM customer_feed
), versions AS (
    SELECT * FROM pooled WHERE id IS NOT NULL AND valid_from IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY id, valid_from
        ORDER BY from_feed DESC, run_id DESC, first_name DESC, last_name DESC, state_id DESC) = 1
)
SELECT id, valid_from, coalesce(lead(valid_from) OVER in_order, TIMESTAMP '2099-01-01 12:00:00') AS valid_to,
    lead(valid_from) OVER in_order IS NULL AS is_current, md5(id::VARCHAR || valid_from::VARCHAR) AS customer_sur_id,
    first_name, last_name, state_id
FROM versions WINDOW in_order AS (PARTITION BY id ORDER BY valid_from)
