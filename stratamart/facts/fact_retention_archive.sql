-- Orders and buyers per day and state of all finished runs but the two newest.
WITH expired AS (
    SELECT DISTINCT run_id FROM stored_fct_orders JOIN etl_runs USING (run_id) WHERE NOT is_pending
    ORDER BY run_id DESC OFFSET 2
), located AS (
    SELECT *, (SELECT max(state_id) FROM stored_dim_customer d WHERE d.customer_sur_id = f.customer_sur_id) AS state_id
    FROM stored_fct_orders f WHERE run_id IN (SELECT run_id FROM expired)
)
SELECT delivered_on::DATE AS deliver_date, state_id, count(*) AS num_orders, count(DISTINCT customer_id) AS buyer_count,
    run_id
FROM located GROUP BY ALL
