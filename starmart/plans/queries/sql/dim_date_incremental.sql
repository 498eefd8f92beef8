WITH members AS (
    SELECT
        date_id
    FROM bronze_sales
    WHERE date_id IS NOT NULL
    GROUP BY date_id
)
SELECT date_id, dim_date_key, dim_date_key AS stored_key, 'kept' AS status
FROM stored_dim_date
UNION ALL
SELECT
    *,
    (SELECT greatest(max(dim_date_key), 0) FROM stored_dim_date)
        + row_number() OVER (ORDER BY date_id),
    NULL,
    'inserted'
FROM members
ANTI JOIN stored_dim_date USING (date_id)
