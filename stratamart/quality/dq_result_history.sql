-- Each feed rule's record over the runs.
WITH cells AS (
    SELECT 'customer_feed' AS suite, * FROM (SELECT run_id AS batch, COLUMNS(*)::VARCHAR FROM customer_feed)
        UNPIVOT INCLUDE NULLS (cell FOR checked_column IN (COLUMNS(* EXCLUDE batch)))
    UNION ALL
    SELECT 'order_feed' AS suite, * FROM (SELECT run_id AS batch, COLUMNS(*)::VARCHAR FROM order_feed)
        UNPIVOT INCLUDE NULLS (cell FOR checked_column IN (COLUMNS(* EXCLUDE batch)))
), results AS (
    SELECT rule_id, batch, count(cell) = if(rule_kind = 'unique', count(DISTINCT cell), count(*)) AS success
    FROM cells JOIN quality_rules USING (suite, checked_column) WHERE rule_kind IN ('not_null', 'unique')
    GROUP BY rule_id, rule_kind, batch
), numbered AS (
    SELECT *, row_number() OVER (PARTITION BY rule_id ORDER BY batch) AS place FROM results
), streaks AS (
    SELECT *, place - max(if(success, place, 0)) OVER (PARTITION BY rule_id ORDER BY batch) AS streak FROM numbered
)
SELECT rule_id, count(*) AS runs_checked, count(*) FILTER (NOT success) AS runs_failed, max(batch) AS latest_run_id,
    arg_max(success, batch) AS latest_success, max(batch) FILTER (NOT success) AS last_failed_run_id,
    max(streak) AS longest_failure_streak
FROM streaks GROUP BY rule_id
