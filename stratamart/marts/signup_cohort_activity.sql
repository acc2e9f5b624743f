-- The share of each month's sign-ups with an order in each month since.
WITH cohorts AS (
    SELECT id, date_trunc('month', min(datetime_created))::DATE AS cohort_month
    FROM (SELECT id, datetime_created FROM customer_feed UNION ALL SELECT id, datetime_created FROM stored_dim_customer)
    WHERE id IS NOT NULL AND datetime_created IS NOT NULL GROUP BY id
), sized AS (
    SELECT *, count(*) OVER (PARTITION BY cohort_month) AS cohort_size FROM cohorts
), placings AS (
    SELECT customer_id, datetime_order_placed FROM order_feed
    UNION ALL SELECT customer_id, datetime_order_placed FROM stored_fct_orders
)
SELECT cohort_month, date_diff('month', cohort_month, datetime_order_placed::DATE)::INT AS months_since, cohort_size,
    count(DISTINCT id) AS active_count, count(DISTINCT id) / cohort_size AS active_share
FROM sized JOIN placings ON customer_id = id AND datetime_order_placed >= cohort_month
GROUP BY cohort_month, months_since, cohort_size
