WITH deliveries AS (
    SELECT *, 1 AS delivery FROM bronze_sales
    UNION ALL BY NAME
    SELECT *, 2 AS delivery FROM bronze_increment
),
sightings (table_name, member_id, name, ingested_at, delivery) AS (
    SELECT 'dim_dealer', dealer_id::VARCHAR, dealer_name, ingested_at, delivery FROM deliveries
    UNION ALL
    SELECT 'dim_branch', branch_id::VARCHAR, branch_name, ingested_at, delivery FROM deliveries
    UNION ALL
    SELECT 'dim_model', model_id, NULL, ingested_at, delivery FROM deliveries
    UNION ALL
    SELECT 'dim_date', date_id::VARCHAR, NULL, ingested_at, delivery FROM deliveries
),
members AS (
    SELECT
        table_name,
        min(delivery) AS first_run,
        first(name ORDER BY name IS NULL, ingested_at DESC, name DESC) FILTER (delivery = 1)
            IS DISTINCT FROM first(name ORDER BY name IS NULL, ingested_at DESC, name DESC)
            AS renamed
    FROM sightings
    WHERE member_id IS NOT NULL
    GROUP BY table_name, member_id
),
runs AS (
    SELECT table_name, unnest([1, 2, 3]) AS run_number
    FROM (SELECT unnest(['dim_model', 'dim_branch', 'dim_dealer', 'dim_date']) AS table_name)
)
SELECT
    run_number,
    table_name,
    count(*) FILTER (first_run <= run_number) AS row_count,
    count(*) FILTER (first_run = run_number) AS added,
    count(*) FILTER (run_number = 2 AND first_run = 1 AND renamed) AS updated,
    0::BIGINT AS rekeyed
FROM runs
LEFT JOIN members USING (table_name)
GROUP BY run_number, table_name
UNION ALL
SELECT 1, 'fact_sales', count(*), NULL, NULL, NULL FROM bronze_sales
UNION ALL
SELECT unnest([2, 3]), 'fact_sales', count(*), NULL, NULL, NULL FROM deliveries
