-- Stretches of equal attributes, found as a constant difference of two row numbers.
WITH versions AS (
    SELECT * FROM stored_dim_customer WHERE valid_from IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY id, valid_from
        ORDER BY valid_to DESC, first_name DESC, last_name DESC, state_id DESC) = 1
), numbered AS (
    SELECT *, row_number() OVER (PARTITION BY id ORDER BY valid_from)
        - row_number() OVER (PARTITION BY id, first_name, last_name, state_id ORDER BY valid_from) AS stretch
    FROM versions
)
SELECT id, min(n.valid_from) AS valid_from, arg_max(n.valid_to, n.valid_from) AS valid_to,
    first_name, last_name, state_id, count(*) AS versions_folded
FROM numbered n GROUP BY id, first_name, last_name, state_id, stretch
