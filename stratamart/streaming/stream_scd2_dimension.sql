-- All extracted versions, each lasting until the next.
WITH versions AS (
    SELECT *, datetime_updated AS valid_from FROM customer_feed WHERE id IS NOT NULL AND datetime_updated IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY id, datetime_updated
        ORDER BY run_id DESC, first_name DESC, last_name DESC, state_id DESC) = 1
)
SELECT id, valid_from, coalesce(lead(valid_from) OVER in_order, TIMESTAMP '2099-01-01 12:00:00') AS valid_to,
    lead(valid_from) OVER in_order IS NULL AS is_current, md5(id::VARCHAR || valid_from::VARCHAR) AS customer_sur_id,
    first_name, last_name, state_id
FROM versions WINDOW in_order AS (PARTITION BY id ORDER BY valid_from)
