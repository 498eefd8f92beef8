WITH sales AS (
    SELECT *, year(date_id)::INTEGER AS calendar_year
    FROM stored_fact
    LEFT JOIN stored_dim_dealer USING (dim_dealer_key)
    LEFT JOIN stored_dim_model USING (dim_model_key)
    LEFT JOIN stored_dim_date USING (dim_date_key)
)
SELECT
    grouping(calendar_year, model_category, dealer_id)::INTEGER AS rolled_up,
    calendar_year,
    model_category,
    dealer_id,
    count(*) AS row_count,
    sum(units_sold)::BIGINT AS units_sold,
    sum(revenue)::DECIMAL(24, 2) AS revenue
FROM sales
GROUP BY CUBE (calendar_year, model_category, dealer_id)
HAVING count(*) > 0
