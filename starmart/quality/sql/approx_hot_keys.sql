WITH ids (dimension, member_id) AS (
    SELECT 'dealer', dealer_id::VARCHAR FROM bronze_sales
    UNION ALL
    SELECT 'branch', branch_id::VARCHAR FROM bronze_sales
    UNION ALL
    SELECT 'model', model_id::VARCHAR FROM bronze_sales
    UNION ALL
    SELECT 'date', date_id::VARCHAR FROM bronze_sales
)
SELECT
    dimension,
    member_id,
    count(*) AS estimated_rows,
    (SELECT count(*) FROM bronze_sales) AS total_rows
FROM ids
GROUP BY dimension, member_id
HAVING 100 * count(*) >= (SELECT count(*) FROM bronze_sales)
