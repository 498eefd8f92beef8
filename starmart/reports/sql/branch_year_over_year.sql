WITH yearly AS (
    SELECT
        branch_id,
        sale_year,
        coalesce(sum(units_sold), 0)::BIGINT AS units_sold,
        coalesce(sum(revenue), 0)::DECIMAL(24, 2) AS revenue
    FROM bronze_sales
    WHERE branch_id IS NOT NULL AND sale_year IS NOT NULL
    GROUP BY ALL
)
SELECT
    yearly.*,
    earlier.units_sold AS prior_units,
    earlier.revenue AS prior_revenue,
    CASE
        WHEN earlier.revenue > 0
        THEN (yearly.revenue - earlier.revenue)::DOUBLE / earlier.revenue::DOUBLE
    END AS revenue_growth
FROM yearly
LEFT JOIN yearly AS earlier
    ON earlier.branch_id = yearly.branch_id AND earlier.sale_year = yearly.sale_year::BIGINT - 1
