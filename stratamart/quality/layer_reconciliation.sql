-- Per run, the rows of the feed, of the fact, and of both.
WITH facts AS (
    SELECT order_id, customer_id, item_id, item_name, delivered_on, datetime_order_placed, run_id FROM stored_fct_orders
), sides AS (
    SELECT run_id, 'feed' AS side FROM order_feed
    UNION ALL SELECT run_id, 'fact' FROM facts
    UNION ALL SELECT run_id, 'both' FROM (SELECT * FROM order_feed INTERSECT ALL SELECT * FROM facts)
)
SELECT run_id, count(*) FILTER (side = 'feed') AS feed_rows, count(*) FILTER (side = 'fact') AS fact_rows,
    count(*) FILTER (side = 'both') AS matched_rows, feed_rows - matched_rows AS only_in_feed,
    fact_rows - matched_rows AS only_in_fact, only_in_feed = 0 AND only_in_fact = 0 AS in_step
FROM sides GROUP BY run_id
