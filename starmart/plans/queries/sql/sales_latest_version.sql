SELECT
    *,
    count(*) OVER (PARTITION BY sale_id) AS row_count,
    min(ingested_at) OVER (PARTITION BY sale_id) AS first_ingested_at
FROM bronze_sales
QUALIFY row_number() OVER (PARTITION BY sale_id ORDER BY ingested_at DESC) = 1
