WITH star_tables (table_name, row_count, max_key) AS (
    SELECT 'dim_dealer', count(*), coalesce(max(dim_dealer_key), 0) FROM stored_dim_dealer
    UNION ALL
    SELECT 'dim_branch', count(*), coalesce(max(dim_branch_key), 0) FROM stored_dim_branch
    UNION ALL
    SELECT 'dim_model', count(*), coalesce(max(dim_model_key), 0) FROM stored_dim_model
    UNION ALL
    SELECT 'dim_date', count(*), coalesce(max(dim_date_key), 0) FROM stored_dim_date
    UNION ALL
    SELECT 'fact_sales', count(*), NULL FROM stored_fact
)
SELECT 1 AS run_number, table_name, false AS existed, row_count, max_key FROM star_tables
UNION ALL
SELECT 2, table_name, true, row_count, max_key FROM star_tables
