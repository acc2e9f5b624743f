-- Per customer who asked for erasure, the named rows of the scheduled runs that started after their first request.
WITH asked AS (
    SELECT customer_id AS id, min(requested_at) AS requested_at FROM erasure_requests
    WHERE customer_id IS NOT NULL GROUP BY ALL
), named AS (
    SELECT id, run_id, started_at FROM customer_feed JOIN etl_runs USING (run_id)
    WHERE first_name IS NOT NULL OR last_name IS NOT NULL
)
SELECT asked.id, requested_at, count(DISTINCT run_id) AS named_runs, count(run_id) AS named_rows,
    max(run_id) AS last_run_id
FROM asked LEFT JOIN named ON asked.id = named.id AND started_at > requested_at GROUP BY ALL
