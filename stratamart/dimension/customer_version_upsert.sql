-- The last run's row for each id and time, and every row that lacks one of them.
SELECT * FROM customer_feed
QUALIFY id IS NULL OR datetime_updated IS NULL OR row_number() OVER (PARTITION BY id, datetime_updated
    ORDER BY run_id DESC, first_name DESC, last_name DESC, state_id DESC, datetime_created DESC) = 1
