-- The stored dimension with all newer extracted versions chained onto it.
WITH fresh AS (
    SELECT * FROM customer_feed c
    WHERE id IS NOT NULL AND datetime_updated IS NOT NULL
        AND NOT EXISTS (SELECT 1 FROM stored_dim_customer d WHERE d.id = c.id
            AND d.datetime_updated >= c.datetime_updated)
    QUALIFY row_number() OVER (PARTITION BY id, datetime_updated
        ORDER BY run_id DESC, first_name DESC, last_name DESC, state_id DESC, datetime_created DESC) = 1
), earliest AS (
    SELECT id, min(datetime_updated) AS closed_at, arg_min(run_id, datetime_updated) AS closed_by FROM fresh GROUP BY id
), versions AS (
    SELECT d.*, closed_at, closed_by FROM stored_dim_customer d LEFT JOIN earliest e ON e.id = d.id AND is_current
    UNION ALL
    SELECT id, md5(id::VARCHAR || datetime_updated::VARCHAR), first_name, last_name, state_id, datetime_created,
        datetime_updated, true, datetime_updated, TIMESTAMP '2099-01-01 12:00:00', run_id,
        lead(datetime_updated) OVER in_order, lead(run_id) OVER in_order
    FROM fresh WINDOW in_order AS (PARTITION BY id ORDER BY datetime_updated)
)
SELECT id, customer_sur_id, first_name, last_name, state_id, datetime_created,
    coalesce(closed_at, datetime_updated) AS datetime_updated, is_current AND closed_at IS NULL AS is_current,
    valid_from, coalesce(closed_at, valid_to) AS valid_to, coalesce(closed_by, run_id) AS run_id
FROM versions
