-- Pairs of item names with at least five customers in common.
WITH baskets AS (
    SELECT DISTINCT customer_id, lower(trim(item_name, ' ')) AS item
    FROM order_feed WHERE customer_id IS NOT NULL AND trim(item_name, ' ') != ''
), counted AS (
    SELECT *, count(*) OVER (PARTITION BY item) AS customers FROM baskets
)
SELECT a.item AS item_a, b.item AS item_b, count(*) AS both_count, a.customers AS a_count, b.customers AS b_count,
    count(*) * (SELECT count(DISTINCT customer_id) FROM baskets) / (a.customers * b.customers) AS lift
FROM counted a JOIN counted b ON a.customer_id = b.customer_id AND a.item < b.item
GROUP BY a.item, b.item, a.customers, b.customers HAVING count(*) >= 5
