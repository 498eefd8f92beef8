WITH members AS (
    SELECT
        date_id
    FROM bronze_sales
    WHERE date_id IS NOT NULL
    GROUP BY date_id
)
SELECT *, row_number() OVER (ORDER BY date_id) AS dim_date_key
FROM members
