WITH sightings AS (
    SELECT dealer_id, ingested_at, max(dealer_name) AS dealer_name
    FROM (SELECT * FROM bronze_sales UNION ALL BY NAME SELECT * FROM bronze_increment)
    WHERE dealer_id IS NOT NULL AND dealer_name IS NOT NULL
    GROUP BY ALL
),
openings AS (
    SELECT *
    FROM sightings
    QUALIFY dealer_name
        IS DISTINCT FROM lag(dealer_name) OVER (PARTITION BY dealer_id ORDER BY ingested_at)
)
SELECT
    dealer_id,
    (row_number() OVER in_time)::INTEGER AS version_number,
    dealer_name,
    ingested_at AS valid_from,
    lead(ingested_at) OVER in_time AS valid_to,
    lead(ingested_at) OVER in_time IS NULL AS is_current
FROM openings
WINDOW in_time AS (PARTITION BY dealer_id ORDER BY ingested_at)
