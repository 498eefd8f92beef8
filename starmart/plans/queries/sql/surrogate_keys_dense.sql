WITH deliveries AS (
    SELECT *, 1 AS delivery FROM bronze_sales
    UNION ALL BY NAME
    SELECT *, 2 AS delivery FROM bronze_increment
)
SELECT
    sale_id,
    row_number() OVER (ORDER BY min(delivery), sale_id) AS sale_key,
    min(delivery) AS load_number
FROM deliveries
GROUP BY sale_id
