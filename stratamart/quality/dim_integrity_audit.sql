-- The flaws of each customer's stored history.
WITH ordered AS (
    SELECT *, max(valid_to) OVER (PARTITION BY id ORDER BY valid_from, valid_to
        ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS covered_until
    FROM stored_dim_customer
)
SELECT id, count(*) AS version_count, count(*) FILTER (is_current) AS open_count,
    count(*) FILTER ((customer_sur_id = md5(id::VARCHAR || valid_from::VARCHAR)) IS NOT TRUE) AS wrong_keys,
    count(customer_sur_id) - count(DISTINCT customer_sur_id) AS repeated_keys,
    count(*) FILTER (valid_from > covered_until) AS gap_count,
    count(*) FILTER (valid_from < covered_until) AS overlap_count,
    open_count = 1 AND wrong_keys + repeated_keys + gap_count + overlap_count = 0 AS is_sound
FROM ordered GROUP BY id
