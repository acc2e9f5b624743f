-- The twenty values with the most rows, of those that break a uniqueness rule in a batch.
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
), repeats AS (
    SELECT rule_id, batch AS run_id, cell AS repeated_value, count(*) AS row_count
    FROM cells JOIN quality_rules USING (suite, checked_column) WHERE rule_kind = 'unique' AND cell IS NOT NULL
    GROUP BY ALL HAVING count(*) > 1
)
SELECT rule_id, run_id,
    (row_number() OVER (PARTITION BY rule_id, run_id ORDER BY row_count DESC, repeated_value))::INT AS value_rank,
    repeated_value, row_count
FROM repeats QUALIFY value_rank <= 20
