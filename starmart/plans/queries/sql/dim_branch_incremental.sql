WITH members AS (
    SELECT
        branch_id,
        first(branch_name ORDER BY branch_name IS NULL, ingested_at DESC, branch_name DESC)
            AS branch_name
    FROM bronze_sales
    WHERE branch_id IS NOT NULL
    GROUP BY branch_id
)
SELECT
    stored.branch_id,
    if(members.branch_id IS NULL, stored.branch_name, members.branch_name) AS branch_name,
    dim_branch_key,
    dim_branch_key AS stored_key,
    CASE
        WHEN members.branch_id IS NULL THEN 'kept'
        WHEN members.branch_name IS DISTINCT FROM stored.branch_name THEN 'updated'
        ELSE 'kept'
    END AS status
FROM stored_dim_branch AS stored
LEFT JOIN members ON members.branch_id = stored.branch_id
UNION ALL
SELECT
    *,
    (SELECT greatest(max(dim_branch_key), 0) FROM stored_dim_branch)
        + row_number() OVER (ORDER BY branch_id),
    NULL,
    'inserted'
FROM members
ANTI JOIN stored_dim_branch USING (branch_id)
