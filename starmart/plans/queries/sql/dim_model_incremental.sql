WITH members AS (
    SELECT
        model_id,
        split_part(model_id, '-', 1) AS model_category
    FROM bronze_sales
    WHERE model_id IS NOT NULL
    GROUP BY model_id
)
SELECT
    stored.model_id,
    if(members.model_id IS NULL, stored.model_category, members.model_category) AS model_category,
    dim_model_key,
    dim_model_key AS stored_key,
    CASE
        WHEN members.model_id IS NULL THEN 'kept'
        WHEN members.model_category IS DISTINCT FROM stored.model_category THEN 'updated'
        ELSE 'kept'
    END AS status
FROM stored_dim_model AS stored
LEFT JOIN members ON members.model_id = stored.model_id
UNION ALL
SELECT
    *,
    (SELECT greatest(max(dim_model_key), 0) FROM stored_dim_model)
        + row_number() OVER (ORDER BY model_id),
    NULL,
    'inserted'
FROM members
ANTI JOIN stored_dim_model USING (model_id)
