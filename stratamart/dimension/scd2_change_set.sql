-- The three kinds of change, each by a join of its own.
WITH incoming AS (
    SELECT id, md5(id::VARCHAR || datetime_updated::VARCHAR) AS customer_sur_id, first_name, last_name, state_id,
        datetime_created, datetime_updated, true AS is_current, datetime_updated AS valid_from,
        TIMESTAMP '2099-01-01 12:00:00' AS valid_to
    FROM customer_feed
), stored AS (
    SELECT * FROM stored_dim_customer WHERE is_current
)
SELECT 'net_new' AS change_kind, i.* FROM incoming i
WHERE NOT EXISTS (SELECT 1 FROM stored s WHERE s.id = i.id AND s.datetime_updated < i.datetime_updated)
UNION ALL
SELECT 'new_version', i.* FROM incoming i JOIN stored s ON s.id = i.id AND s.datetime_updated < i.datetime_updated
UNION ALL
SELECT 'closed', s.id, s.customer_sur_id, s.first_name, s.last_name, s.state_id, s.datetime_created,
    i.datetime_updated, false, s.valid_from, i.datetime_updated
FROM incoming i JOIN stored s ON s.id = i.id AND s.datetime_updated < i.datetime_updated
