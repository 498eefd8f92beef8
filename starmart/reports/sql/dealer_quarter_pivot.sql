SELECT
    dealer_id,
    year(date_id)::INTEGER AS calendar_year,
    sum(revenue) FILTER (quarter(date_id) = 1)::DECIMAL(24, 2) AS q1_revenue,
    sum(revenue) FILTER (quarter(date_id) = 2)::DECIMAL(24, 2) AS q2_revenue,
    sum(revenue) FILTER (quarter(date_id) = 3)::DECIMAL(24, 2) AS q3_revenue,
    sum(revenue) FILTER (quarter(date_id) = 4)::DECIMAL(24, 2) AS q4_revenue,
    sum(revenue)::DECIMAL(24, 2) AS year_revenue
FROM stored_fact
LEFT JOIN stored_dim_dealer USING (dim_dealer_key)
LEFT JOIN stored_dim_date USING (dim_date_key)
WHERE date_id IS NOT NULL
GROUP BY ALL
