SELECT
    dim_dealer_key, dim_branch_key, dim_model_key, dim_date_key,
    dealer_id, branch_id, model_id, date_id,
    revenue, units_sold, unit_price,
    coalesce(date_id < DATE '2020-01-01', false) AS archived
FROM stored_fact
LEFT JOIN stored_dim_dealer USING (dim_dealer_key)
LEFT JOIN stored_dim_branch USING (dim_branch_key)
LEFT JOIN stored_dim_model USING (dim_model_key)
LEFT JOIN stored_dim_date USING (dim_date_key)
