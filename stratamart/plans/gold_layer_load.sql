-- Facts per run, day and state of their open version; a run with a null state is not published.
SELECT f.run_id, delivered_on::DATE AS deliver_date, state_id, count(*) AS num_orders,
    bool_and(state_id IS NOT NULL) OVER (PARTITION BY f.run_id) AS published
FROM stored_fct_orders f LEFT JOIN stored_dim_customer d ON d.customer_sur_id = f.customer_sur_id AND is_current
GROUP BY f.run_id, deliver_date, state_id
