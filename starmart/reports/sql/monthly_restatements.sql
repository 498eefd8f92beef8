WITH sales AS (
    SELECT
        sale_id,
        date_trunc('month', date_id)::DATE AS sale_month,
        revenue,
        row_number() OVER (
            PARTITION BY sale_id ORDER BY ingested_at, sale_month NULLS FIRST, revenue NULLS FIRST
        ) AS version,
        count(*) OVER (PARTITION BY sale_id) AS versions
    FROM (SELECT * FROM bronze_sales UNION ALL BY NAME SELECT * FROM bronze_increment)
),
compared AS (
    SELECT
        sales.*,
        sales.sale_month IS DISTINCT FROM original.sale_month
            OR sales.revenue IS DISTINCT FROM original.revenue AS restated
    FROM sales
    JOIN sales AS original ON original.sale_id = sales.sale_id AND original.version = 1
)
SELECT
    sale_month,
    count(*) FILTER (version = versions) AS sale_count,
    count(*) FILTER (version = versions AND restated) AS restated_sales,
    coalesce(sum(revenue) FILTER (version = 1), 0)::DECIMAL(24, 2) AS first_revenue,
    coalesce(sum(revenue) FILTER (version = versions), 0)::DECIMAL(24, 2) AS current_revenue,
    coalesce(sum(revenue), 0)::DECIMAL(24, 2) AS delivered_revenue
FROM compared
GROUP BY sale_month
