-- Every extracted and stored customer row, without names if its customer has asked for that.
WITH asked AS (
    SELECT customer_id AS id, min(requested_at) AS requested_at FROM erasure_requests GROUP BY ALL
), pooled AS (
    SELECT 'dim_customer' AS table_name, * FROM stored_dim_customer
    UNION ALL BY NAME SELECT 'customer' AS table_name, * FROM customer_feed
)
SELECT table_name, id, customer_sur_id,
    if(requested_at IS NULL, first_name, NULL) AS first_name, if(requested_at IS NULL, last_name, NULL) AS last_name,
    state_id, datetime_created, datetime_updated, is_current, valid_from, valid_to, run_id, requested_at
FROM pooled LEFT JOIN asked USING (id)
