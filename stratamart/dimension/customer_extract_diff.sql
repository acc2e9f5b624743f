-- Each run's newest row per customer, compared with that of the run before.
WITH kept AS (
    SELECT * FROM customer_feed WHERE id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY run_id, id
        ORDER BY datetime_updated DESC, first_name DESC, last_name DESC, state_id DESC) = 1
), compared AS (
    SELECT k.run_id, k.id, p.run_id AS previous_run_id, k.datetime_updated AS now, p.datetime_updated AS earlier,
        concat_ws(',', if(k.first_name IS DISTINCT FROM p.first_name, 'first_name', NULL),
            if(k.last_name IS DISTINCT FROM p.last_name, 'last_name', NULL),
            if(k.state_id IS DISTINCT FROM p.state_id, 'state_id', NULL)) AS differences
    FROM kept k LEFT JOIN kept p ON p.id = k.id AND p.run_id < k.run_id
    QUALIFY row_number() OVER (PARTITION BY k.run_id, k.id ORDER BY p.run_id DESC) = 1
)
SELECT run_id, id, previous_run_id,
    CASE WHEN previous_run_id IS NULL THEN 'first_seen'
         WHEN now IS NULL OR earlier IS NULL THEN 'no_time'
         WHEN now < earlier THEN 'late'
         WHEN now = earlier AND differences = '' THEN 'resent'
         WHEN now = earlier THEN 'conflict'
         WHEN differences = '' THEN 'touched'
         ELSE 'changed' END AS change_kind,
    if(previous_run_id IS NULL, NULL, differences) AS changed_columns
FROM compared
