-- The versions that differ between the stored dimension and the one after merging each customer's newest row.
WITH newest AS (
    SELECT *, md5(id::VARCHAR || datetime_updated::VARCHAR) AS customer_sur_id
    FROM customer_feed WHERE id IS NOT NULL AND datetime_updated IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY datetime_updated DESC, run_id DESC, first_name DESC,
        last_name DESC, state_id DESC, datetime_created DESC) = 1
), versions AS (
    SELECT id, customer_sur_id, first_name, last_name, state_id, datetime_created, datetime_updated,
        true AS is_current, datetime_updated AS valid_from, TIMESTAMP '2099-01-01 12:00:00' AS valid_to, run_id
    FROM newest
), others AS (
    SELECT d.*, is_current AND d.datetime_updated < n.datetime_updated AS closes,
        n.datetime_updated AS closed_at, n.run_id AS closed_by
    FROM stored_dim_customer d LEFT JOIN newest n USING (id)
    WHERE NOT EXISTS (SELECT 1 FROM versions v WHERE v.customer_sur_id = d.customer_sur_id)
), merged AS (
    SELECT v.* FROM versions v LEFT JOIN stored_dim_customer d USING (customer_sur_id)
    UNION ALL
    SELECT id, customer_sur_id, first_name, last_name, state_id, datetime_created,
        if(closes, closed_at, datetime_updated), if(closes, false, is_current), valid_from,
        if(closes, closed_at, valid_to), run_id
    FROM others
), old AS (
    SELECT * EXCLUDE run_id FROM stored_dim_customer
), new AS (
    SELECT * EXCLUDE run_id FROM merged
), differing AS (
    (FROM old EXCEPT ALL FROM new) UNION ALL (FROM new EXCEPT ALL FROM old)
), counted AS (
    SELECT id, customer_sur_id, count(*) FILTER (is_old) AS rows_before, count(*) FILTER (NOT is_old) AS rows_after,
        count(*) FILTER (is_current AND NOT is_old) - count(*) FILTER (is_current AND is_old) AS opened
    FROM (SELECT *, true AS is_old FROM old UNION ALL SELECT *, false FROM new) pooled
    WHERE EXISTS (
        SELECT 1 FROM differing d
        WHERE d.id = pooled.id AND d.customer_sur_id IS NOT DISTINCT FROM pooled.customer_sur_id
    )
    GROUP BY ALL
)
SELECT id, customer_sur_id,
    CASE WHEN rows_before = 0 THEN 'inserted' WHEN rows_after = 0 THEN 'removed'
         WHEN opened < 0 THEN 'closed' WHEN opened > 0 THEN 'reopened' ELSE 'rewritten'
    END AS effect,
    rows_before, rows_after
FROM counted
