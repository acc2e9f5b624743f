-- The result of every configured rule on every batch.
WITH cells AS (
    SELECT 'customer_feed' AS suite, * FROM (SELECT run_id AS batch, COLUMNS(*)::VARCHAR FROM customer_feed)
        UNPIVOT INCLUDE NULLS (cell FOR checked_column IN (COLUMNS(* EXCLUDE batch)))
    UNION ALL
    SELECT 'order_feed' AS suite, * FROM (SELECT run_id AS batch, COLUMNS(*)::VARCHAR FROM order_feed)
        UNPIVOT INCLUDE NULLS (cell FOR checked_column IN (COLUMNS(* EXCLUDE batch)))
    UNION ALL
    SELECT 'stored_fct_orders' AS suite, * FROM (SELECT run_id AS batch, COLUMNS(*)::VARCHAR FROM stored_fct_orders)
        UNPIVOT INCLUDE NULLS (cell FOR checked_column IN (COLUMNS(* EXCLUDE batch)))
    UNION ALL
    SELECT 'stored_dim_customer' AS suite, * FROM (SELECT 'all' AS batch, COLUMNS(*)::VARCHAR FROM stored_dim_customer)
        UNPIVOT INCLUDE NULLS (cell FOR checked_column IN (COLUMNS(* EXCLUDE batch)))
), dimension_columns AS (
    SELECT column_name FROM (DESCRIBE stored_dim_customer)
), counted AS (
    SELECT *, count(cell) OVER (PARTITION BY rule_id, batch, cell) AS copies
    FROM cells JOIN quality_rules USING (suite, checked_column) WHERE rule_kind IN ('not_null', 'unique')
)
SELECT rule_id, batch AS run_id, suite, rule_kind, checked_column, count(*) AS element_count,
    count(*) - count(cell) AS missing_count,
    count(*) FILTER (if(rule_kind = 'unique', copies > 1, cell IS NULL)) AS unexpected_count,
    unexpected_count = 0 AS success
FROM counted GROUP BY rule_id, batch, suite, rule_kind, checked_column
UNION ALL
SELECT rule_id, 'all', suite, rule_kind, checked_column, 0, 0, 0, true FROM quality_rules
WHERE suite = 'stored_dim_customer' AND rule_kind IN ('not_null', 'unique')
    AND checked_column IN (FROM dimension_columns) AND NOT EXISTS (FROM stored_dim_customer)
