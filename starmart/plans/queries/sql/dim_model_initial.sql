WITH members AS (
    SELECT
        model_id,
        split_part(model_id, '-', 1) AS model_category
    FROM bronze_sales
    WHERE model_id IS NOT NULL
    GROUP BY model_id
)
SELECT *, row_number() OVER (ORDER BY model_id) AS dim_model_key
FROM members
