-- The last quarter's rates of moving, applied eight times.
WITH RECURSIVE customers AS (
    SELECT first(state_id ORDER BY valid_from DESC, state_id DESC) FILTER (valid_from < '2023-10-01') AS origin,
        first(state_id ORDER BY valid_from DESC, state_id DESC) FILTER (valid_from < '2024-01-01') AS destination
    FROM stored_dim_customer WHERE state_id IN (SELECT state_id FROM state_codes) GROUP BY id
), rates AS (
    SELECT origin, destination, count(*) / sum(count(*)) OVER (PARTITION BY origin) AS rate
    FROM customers WHERE origin IS NOT NULL GROUP BY origin, destination
    UNION ALL
    SELECT state_id, state_id, 1 FROM state_codes WHERE NOT EXISTS (SELECT 1 FROM customers WHERE origin = state_id)
), projection AS (
    SELECT state_id, 0 AS quarters_ahead, count(destination)::DOUBLE AS expected_customers
    FROM state_codes LEFT JOIN customers ON destination = state_id GROUP BY state_id
    UNION ALL
    SELECT s.state_id, quarters_ahead + 1, sum(expected_customers * coalesce(rate, 0))
    FROM projection p JOIN state_codes s ON quarters_ahead < 8
    LEFT JOIN rates ON origin = p.state_id AND destination = s.state_id
    GROUP BY s.state_id, quarters_ahead
)
SELECT * FROM projection
