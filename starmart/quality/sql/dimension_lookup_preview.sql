WITH delivered (dimension, member_id, n) AS (
    SELECT 'dealer', dealer_id::VARCHAR, count(*) FROM bronze_increment GROUP BY dealer_id
    UNION ALL
    SELECT 'branch', branch_id::VARCHAR, count(*) FROM bronze_increment GROUP BY branch_id
    UNION ALL
    SELECT 'model', model_id::VARCHAR, count(*) FROM bronze_increment GROUP BY model_id
    UNION ALL
    SELECT 'date', date_id::VARCHAR, count(*) FROM bronze_increment GROUP BY date_id
),
stored (dimension, member_id, stored_key) AS (
    SELECT 'dealer', dealer_id::VARCHAR, min(dim_dealer_key) FROM stored_dim_dealer GROUP BY 2
    UNION ALL
    SELECT 'branch', branch_id::VARCHAR, min(dim_branch_key) FROM stored_dim_branch GROUP BY 2
    UNION ALL
    SELECT 'model', model_id::VARCHAR, min(dim_model_key) FROM stored_dim_model GROUP BY 2
    UNION ALL
    SELECT 'date', date_id::VARCHAR, min(dim_date_key) FROM stored_dim_date GROUP BY 2
)
SELECT
    dimension,
    member_id,
    CASE WHEN stored_key IS NULL THEN 'new' WHEN n IS NULL THEN 'absent' ELSE 'known' END AS status,
    stored_key,
    coalesce(n, 0) AS incoming_rows
FROM delivered
FULL JOIN stored USING (dimension, member_id)
WHERE member_id IS NOT NULL
