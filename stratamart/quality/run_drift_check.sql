-- Each order extract's size and item mix, compared with the extract before.
WITH runs AS (
    SELECT run_id, count(*) AS row_count, avg((delivered_on IS NULL)::INT) AS undelivered_share,
        lag(run_id) OVER (ORDER BY run_id) AS previous_run_id,
        count(*) / lag(count(*)) OVER (ORDER BY run_id) AS row_ratio
    FROM order_feed GROUP BY run_id
), shares AS (
    SELECT run_id, item_name, count(*) / sum(count(*)) OVER (PARTITION BY run_id) AS share
    FROM order_feed GROUP BY run_id, item_name
)
SELECT *, if(previous_run_id IS NULL, NULL, 1 - (
    SELECT coalesce(sum(least(a.share, b.share)), 0)
    FROM shares a JOIN shares b ON a.item_name IS NOT DISTINCT FROM b.item_name
    WHERE a.run_id = r.run_id AND b.run_id = r.previous_run_id
)) AS item_distance
FROM runs r
