-- Trade orders per day of their last shipment and their customer's nation.
SELECT (SELECT max(l_shipdate)::DATE FROM lineitem WHERE l_orderkey = o_orderkey) AS deliver_date,
    n_name AS state_id, count(*) AS num_orders
FROM orders JOIN customer ON o_custkey = c_custkey JOIN nation ON c_nationkey = n_nationkey
GROUP BY deliver_date, state_id
