WITH bronze AS (
    SELECT date_id, count(*) AS n, sum(units_sold) AS units, sum(revenue) AS revenue
    FROM bronze_sales
    GROUP BY date_id
),
fact AS (
    SELECT date_id, count(*) AS n, sum(units_sold) AS units, sum(revenue) AS revenue
    FROM stored_fact
    LEFT JOIN stored_dim_date USING (dim_date_key)
    GROUP BY date_id
)
SELECT
    coalesce(bronze.date_id, fact.date_id) AS date_id,
    coalesce(bronze.n, 0) AS bronze_rows,
    coalesce(bronze.units, 0)::BIGINT AS bronze_units,
    coalesce(bronze.revenue, 0)::DECIMAL(24, 2) AS bronze_revenue,
    coalesce(fact.n, 0) AS fact_rows,
    coalesce(fact.units, 0)::BIGINT AS fact_units,
    coalesce(fact.revenue, 0)::DECIMAL(24, 2) AS fact_revenue,
    CASE
        WHEN fact.n IS NULL THEN 'bronze_only'
        WHEN bronze.n IS NULL THEN 'fact_only'
        WHEN (bronze_rows, bronze_units, bronze_revenue) = (fact_rows, fact_units, fact_revenue)
            THEN 'match'
        ELSE 'differs'
    END AS status
FROM bronze
FULL JOIN fact ON bronze.date_id IS NOT DISTINCT FROM fact.date_id
