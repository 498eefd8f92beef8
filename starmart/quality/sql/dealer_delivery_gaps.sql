WITH landed AS (
    SELECT DISTINCT dealer_id, (ingested_at AT TIME ZONE 'UTC')::DATE AS load_day
    FROM (SELECT * FROM bronze_sales UNION ALL BY NAME SELECT * FROM bronze_increment)
),
followed AS (
    SELECT
        *,
        lead(load_day) OVER (PARTITION BY dealer_id ORDER BY load_day) AS next_day,
        max(load_day) OVER () AS horizon
    FROM landed
)
SELECT
    dealer_id,
    load_day + 1 AS gap_start,
    coalesce(next_day - 1, horizon) AS gap_end,
    (gap_end - gap_start + 1)::INTEGER AS gap_days,
    gap_end = horizon AS still_open
FROM followed
WHERE dealer_id IS NOT NULL AND gap_days >= 30
