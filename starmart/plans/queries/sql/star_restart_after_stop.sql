WITH member_rows (dimension, member_id, is_stored, units_sold) AS (
    SELECT 'dealer', dealer_id::VARCHAR, false, units_sold FROM bronze_sales
    UNION ALL
    SELECT 'dealer', dealer_id::VARCHAR, true, NULL FROM stored_dim_dealer
    UNION ALL
    SELECT 'branch', branch_id::VARCHAR, false, units_sold FROM bronze_sales
    UNION ALL
    SELECT 'branch', branch_id::VARCHAR, true, NULL FROM stored_dim_branch
    UNION ALL
    SELECT 'model', model_id::VARCHAR, false, units_sold FROM bronze_sales
    UNION ALL
    SELECT 'model', model_id::VARCHAR, true, NULL FROM stored_dim_model
    UNION ALL
    SELECT 'date', date_id::VARCHAR, false, units_sold FROM bronze_sales
    UNION ALL
    SELECT 'date', date_id::VARCHAR, true, NULL FROM stored_dim_date
)
SELECT
    dimension,
    member_id,
    greatest(count(*) FILTER (is_stored), 1) AS dimension_rows,
    count(*) FILTER (NOT is_stored) AS fact_rows,
    sum(units_sold)::BIGINT AS units_sold
FROM member_rows
WHERE member_id IS NOT NULL
GROUP BY ALL
