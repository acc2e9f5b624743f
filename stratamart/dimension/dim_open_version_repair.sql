-- The stored dimension with each customer's newest open version closing their other open ones.
WITH ranked AS (
    SELECT *, row_number() OVER newest_first > 1 AS closes,
        first_value(datetime_updated) OVER newest_first AS closed_at, first_value(run_id) OVER newest_first AS closed_by
    FROM (SELECT DISTINCT * FROM stored_dim_customer WHERE is_current)
    WINDOW newest_first AS (PARTITION BY id ORDER BY datetime_updated DESC, run_id DESC, customer_sur_id DESC,
        first_name DESC, last_name DESC, state_id DESC, datetime_created DESC, valid_from DESC, valid_to DESC)
)
SELECT * FROM stored_dim_customer WHERE NOT is_current
UNION ALL
SELECT id, customer_sur_id, first_name, last_name, state_id, datetime_created, closed_at, NOT closes, valid_from,
    if(closes, coalesce(closed_at, valid_to), valid_to), closed_by
FROM ranked
