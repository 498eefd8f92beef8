WITH first_load AS (
    SELECT
        branch_id,
        first(branch_name ORDER BY branch_name IS NULL, ingested_at DESC, branch_name DESC)
            AS branch_name
    FROM bronze_sales
    WHERE branch_id IS NOT NULL
    GROUP BY branch_id
),
second_load AS (
    SELECT
        branch_id,
        first(branch_name ORDER BY branch_name IS NULL, ingested_at DESC, branch_name DESC)
            AS branch_name
    FROM bronze_increment
    WHERE branch_id IS NOT NULL
    GROUP BY branch_id
),
version_0 AS (
    SELECT branch_id, branch_name, dim_branch_key, dim_branch_key AS stored_key
    FROM stored_dim_branch
),
version_1 AS (
    SELECT
        earlier.branch_id,
        if(loaded.branch_id IS NULL, earlier.branch_name, loaded.branch_name) AS branch_name,
        dim_branch_key,
        stored_key
    FROM version_0 AS earlier
    LEFT JOIN first_load AS loaded ON loaded.branch_id = earlier.branch_id
    UNION ALL
    SELECT
        *,
        (SELECT greatest(max(dim_branch_key), 0) FROM version_0)
            + row_number() OVER (ORDER BY branch_id),
        NULL
    FROM first_load
    ANTI JOIN version_0 USING (branch_id)
),
version_2 AS (
    SELECT
        earlier.branch_id,
        if(loaded.branch_id IS NULL, earlier.branch_name, loaded.branch_name) AS branch_name,
        dim_branch_key,
        stored_key
    FROM version_1 AS earlier
    LEFT JOIN second_load AS loaded ON loaded.branch_id = earlier.branch_id
    UNION ALL
    SELECT
        *,
        (SELECT greatest(max(dim_branch_key), 0) FROM version_1)
            + row_number() OVER (ORDER BY branch_id),
        NULL
    FROM second_load
    ANTI JOIN version_1 USING (branch_id)
)
SELECT 0 AS version_number, * FROM version_0
UNION ALL SELECT 1, * FROM version_1
UNION ALL SELECT 2, * FROM version_2
UNION ALL SELECT 3, * FROM version_1
