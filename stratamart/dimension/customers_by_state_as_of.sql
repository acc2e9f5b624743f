-- Customers per state of their newest version in force at each run start.
WITH in_force AS (
    SELECT r.run_id, state_id
    FROM etl_runs r JOIN stored_dim_customer ON valid_from <= started_at AND started_at < valid_to
    QUALIFY row_number() OVER (PARTITION BY r.run_id, id ORDER BY valid_from DESC, state_id DESC) = 1
)
SELECT run_id, state_id, count(*) AS customer_count FROM in_force GROUP BY ALL
