-- Per run and customer, the extracted times that lie before the customer's newest open version.
WITH late AS (
    SELECT DISTINCT run_id, id, datetime_updated,
        (SELECT max(d.datetime_updated) FROM stored_dim_customer d WHERE d.id = c.id AND is_current) AS open_since,
        EXISTS (SELECT 1 FROM stored_dim_customer d WHERE d.id = c.id AND valid_from = c.datetime_updated) AS is_stored
    FROM customer_feed c
)
SELECT run_id, id, open_since, count(*) AS late_versions, count(*) FILTER (is_stored) AS replayed_versions,
    (SELECT count(*) FROM order_feed o WHERE o.run_id = late.run_id AND customer_id = id) AS orders_at_risk
FROM late WHERE datetime_updated < open_since GROUP BY run_id, id, open_since
