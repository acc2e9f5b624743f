-- First reports of deliveries, by their run and the runs that they missed.
WITH first_reports AS (
    SELECT run_id, delivered_on, started_at FROM order_feed JOIN etl_runs USING (run_id)
    WHERE order_id IS NOT NULL AND delivered_on IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY run_id, delivered_on) = 1
)
SELECT run_id,
    (SELECT count(*)::INT FROM etl_runs r WHERE r.started_at > delivered_on
        AND r.started_at < f.started_at) AS runs_missed,
    count(*) AS num_orders, max(started_at::DATE - delivered_on::DATE)::INT AS max_lag_days
FROM first_reports f GROUP BY run_id, runs_missed
