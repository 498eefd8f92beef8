SELECT
    year(date_id)::INTEGER AS calendar_year,
    date_id, dealer_id, dealer_name, branch_id, branch_name, model_id, model_category,
    revenue, units_sold, unit_price
FROM stored_fact
LEFT JOIN stored_dim_dealer USING (dim_dealer_key)
LEFT JOIN stored_dim_branch USING (dim_branch_key)
LEFT JOIN stored_dim_model USING (dim_model_key)
LEFT JOIN stored_dim_date USING (dim_date_key)
