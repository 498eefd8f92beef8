WITH totals AS (
    SELECT
        branch_id,
        year(date_id)::INTEGER AS calendar_year,
        model_id,
        coalesce(sum(units_sold), 0)::BIGINT AS units_sold,
        coalesce(sum(revenue), 0)::DECIMAL(24, 2) AS revenue
    FROM stored_fact
    LEFT JOIN stored_dim_branch USING (dim_branch_key)
    LEFT JOIN stored_dim_model USING (dim_model_key)
    LEFT JOIN stored_dim_date USING (dim_date_key)
    WHERE branch_id IS NOT NULL AND model_id IS NOT NULL AND date_id IS NOT NULL
    GROUP BY ALL
)
SELECT
    branch_id,
    calendar_year,
    row_number() OVER (
        PARTITION BY branch_id, calendar_year ORDER BY units_sold DESC, revenue DESC, model_id
    )::INTEGER AS place,
    model_id,
    units_sold,
    revenue
FROM totals
QUALIFY place <= 3
