-- Orders per run, day and the state that their customer had as of that run.
WITH numbered AS MATERIALIZED (
    SELECT row_number() OVER () AS row_id, * FROM order_feed
), located AS (
    SELECT o.run_id, delivered_on::DATE AS deliver_date, state_id
    FROM numbered o
    LEFT JOIN customer_feed c ON id = customer_id AND c.run_id <= o.run_id AND datetime_updated IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY row_id ORDER BY datetime_updated DESC, c.run_id DESC, state_id DESC) = 1
)
SELECT run_id, deliver_date, state_id, count(*) AS num_orders FROM located GROUP BY ALL
