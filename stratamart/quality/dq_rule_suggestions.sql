-- In how many runs each possible rule on the feeds held, for the configured rules and those that always held.
WITH cells AS (
    SELECT 'customer_feed' AS suite, * FROM (SELECT COLUMNS(*)::VARCHAR FROM customer_feed)
        UNPIVOT INCLUDE NULLS (cell FOR checked_column IN (COLUMNS(* EXCLUDE run_id)))
    UNION ALL
    SELECT 'order_feed' AS suite, * FROM (SELECT COLUMNS(*)::VARCHAR FROM order_feed)
        UNPIVOT INCLUDE NULLS (cell FOR checked_column IN (COLUMNS(* EXCLUDE run_id)))
), verdicts AS (
    SELECT suite, rule_kind, checked_column,
        count(cell) = if(rule_kind = 'unique', count(DISTINCT cell), count(*)) AS holds
    FROM cells, (VALUES ('not_null'), ('unique')) AS kinds(rule_kind) GROUP BY suite, rule_kind, checked_column, run_id
), records AS (
    SELECT suite, rule_kind, checked_column, count(*) AS runs_checked, count(*) FILTER (holds) AS runs_passed
    FROM verdicts GROUP BY ALL
)
SELECT *, if(runs_passed = 0, 'review', 'keep') AS advice
FROM records SEMI JOIN quality_rules USING (suite, rule_kind, checked_column)
UNION ALL
SELECT *, 'add' FROM records ANTI JOIN quality_rules USING (suite, rule_kind, checked_column)
WHERE runs_passed = runs_checked
