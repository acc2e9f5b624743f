-- The keys that a shifted time explains, that belong to one version, and whose right key is free.
WITH versions AS (
    SELECT DISTINCT id, valid_from, customer_sur_id AS old_sur_id, md5(id::VARCHAR || valid_from::VARCHAR) AS new_sur_id
    FROM stored_dim_customer
), offsets(minutes) AS (
    SELECT unnest(range(-720, 841, 60) || [-570, -210, -150, 210, 270, 330, 345, 390, 525, 570, 630, 765, 825])
)
SELECT v.*, minutes::INT AS zone_offset_minutes,
    (SELECT count(*) FROM stored_fct_orders WHERE customer_sur_id = old_sur_id) AS facts_rekeyed
FROM versions v, offsets
WHERE old_sur_id = md5(id::VARCHAR || (valid_from + to_minutes(minutes))::VARCHAR)
    AND (SELECT count(*) FROM versions other WHERE other.old_sur_id = v.old_sur_id) = 1
    AND NOT EXISTS (SELECT 1 FROM stored_dim_customer WHERE customer_sur_id = new_sur_id)
