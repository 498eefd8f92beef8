WITH models AS (
    SELECT
        model_id,
        sum(revenue) FILTER (sale_year = 2023) AS revenue_then,
        sum(revenue) FILTER (sale_year = 2024) AS revenue_now,
        sum(units_sold) FILTER (sale_year = 2023) AS units_then,
        sum(units_sold) FILTER (sale_year = 2024) AS units_now,
        revenue_then::DOUBLE / units_then AS price_then,
        revenue_now::DOUBLE / units_now AS price_now
    FROM bronze_sales
    WHERE model_id IS NOT NULL AND revenue > 0 AND units_sold > 0 AND sale_year IN (2023, 2024)
    GROUP BY model_id
)
SELECT
    split_part(model_id, '-', 1) AS model_category,
    coalesce(sum(revenue_then), 0)::DECIMAL(24, 2) AS prior_revenue,
    coalesce(sum(revenue_now), 0)::DECIMAL(24, 2) AS revenue,
    coalesce(sum((units_now - units_then) * price_then), 0) AS volume_effect,
    coalesce(sum((price_now - price_then) * units_now), 0) AS price_effect,
    coalesce(sum(revenue_now) FILTER (units_then IS NULL), 0)::DECIMAL(24, 2) AS new_revenue,
    coalesce(sum(revenue_then) FILTER (units_now IS NULL), 0)::DECIMAL(24, 2) AS dropped_revenue
FROM models
GROUP BY ALL
