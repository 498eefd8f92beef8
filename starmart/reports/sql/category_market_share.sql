WITH totals AS (
    SELECT
        date_trunc('month', date_id)::DATE AS sale_month,
        model_category,
        coalesce(sum(units_sold), 0)::BIGINT AS units_sold
    FROM stored_fact
    LEFT JOIN stored_dim_model USING (dim_model_key)
    LEFT JOIN stored_dim_date USING (dim_date_key)
    WHERE date_id IS NOT NULL
    GROUP BY ALL
)
SELECT
    *,
    units_sold / nullif(sum(units_sold) OVER (PARTITION BY sale_month), 0) AS unit_share,
    rank() OVER (PARTITION BY sale_month ORDER BY units_sold DESC)::INTEGER AS place
FROM totals
