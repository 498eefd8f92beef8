WITH deliveries AS (
    SELECT *, 1 AS delivery FROM bronze_sales
    UNION ALL BY NAME
    SELECT *, 2 AS delivery FROM bronze_increment
)
SELECT
    * EXCLUDE (delivery),
    split_part(model_id, '-', 1) AS model_category,
    revenue::DOUBLE / nullif(units_sold, 0) AS unit_price,
    CASE
        WHEN delivery = 1 THEN 'kept'
        WHEN min(delivery) OVER (PARTITION BY sale_id) = 1 THEN 'replaced'
        ELSE 'inserted'
    END AS status
FROM deliveries
QUALIFY row_number() OVER (PARTITION BY sale_id ORDER BY ingested_at DESC, delivery DESC) = 1
