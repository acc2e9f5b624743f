-- Counts per feed, run and column.
WITH cells AS (
    SELECT 'customer_feed' AS table_name, * FROM (SELECT COLUMNS(*)::VARCHAR FROM customer_feed)
        UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(* EXCLUDE run_id)))
    UNION ALL
    SELECT 'order_feed' AS table_name, * FROM (SELECT COLUMNS(*)::VARCHAR FROM order_feed)
        UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(* EXCLUDE run_id)))
), counted AS (
    SELECT *, count(cell) OVER (PARTITION BY table_name, run_id, column_name, cell) AS copies,
        column_name IN ('first_name', 'last_name', 'state_id', 'order_id', 'item_id', 'item_name') AS is_text
    FROM cells
)
SELECT table_name, run_id, column_name, count(*) AS row_count, count(*) - count(cell) AS null_count,
    count(DISTINCT cell) AS distinct_count, max(copies) AS top_count,
    if(is_text, count(*) FILTER (trim(cell, ' ') = ''), NULL) AS blank_count,
    if(is_text, max(length(cell))::INT, NULL) AS max_length
FROM counted GROUP BY table_name, run_id, column_name, is_text
