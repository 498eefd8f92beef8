WITH deliveries AS (
    SELECT *, 1 AS delivery FROM bronze_sales
    UNION ALL BY NAME
    SELECT *, 2 AS delivery FROM bronze_increment
),
current_sales AS (
    SELECT *
    FROM deliveries
    QUALIFY row_number() OVER (PARTITION BY sale_id ORDER BY ingested_at DESC, delivery DESC) = 1
)
SELECT
    dealer_id,
    date_trunc('month', date_id)::DATE AS sale_month,
    count(*) AS sale_count,
    sum(units_sold)::BIGINT AS units_sold,
    sum(revenue)::DECIMAL(24, 2) AS revenue
FROM current_sales
GROUP BY ALL
