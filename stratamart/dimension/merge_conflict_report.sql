-- The keys that occur more than once in a run's change set.
WITH matched AS (
    SELECT c.run_id, md5(c.id::VARCHAR || c.datetime_updated::VARCHAR) AS own_key, d.customer_sur_id AS stored_key
    FROM customer_feed c
    LEFT JOIN stored_dim_customer d ON d.id = c.id AND is_current AND d.datetime_updated < c.datetime_updated
), repeated AS (
    SELECT run_id, customer_sur_id, count(*) AS change_rows
    FROM (SELECT run_id, unnest([own_key, stored_key]) AS customer_sur_id FROM matched)
    WHERE customer_sur_id IS NOT NULL GROUP BY ALL HAVING count(*) > 1
)
SELECT r.run_id, customer_sur_id, change_rows, count(d.id) AS stored_rows, count(d.id) > 0 AS blocks_merge
FROM repeated r LEFT JOIN stored_dim_customer d USING (customer_sur_id) GROUP BY ALL
