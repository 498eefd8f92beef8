WITH members AS (
    SELECT
        branch_id,
        first(branch_name ORDER BY branch_name IS NULL, ingested_at DESC, branch_name DESC)
            AS branch_name
    FROM bronze_sales
    WHERE branch_id IS NOT NULL
    GROUP BY branch_id
)
SELECT *, row_number() OVER (ORDER BY branch_id) AS dim_branch_key
FROM members
