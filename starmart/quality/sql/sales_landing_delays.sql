WITH sales AS (
    SELECT
        first(date_id ORDER BY ingested_at DESC, date_id DESC NULLS LAST) AS sold_on,
        (min(ingested_at) AT TIME ZONE 'UTC')::DATE - sold_on AS delay
    FROM (SELECT * FROM bronze_sales UNION ALL BY NAME SELECT * FROM bronze_increment)
    GROUP BY sale_id
)
SELECT
    date_trunc('month', sold_on)::DATE AS sale_month,
    count(*) AS sale_count,
    count(*) FILTER (delay <= 1) / count(*) AS share_within_1_days,
    count(*) FILTER (delay <= 7) / count(*) AS share_within_7_days,
    count(*) FILTER (delay <= 30) / count(*) AS share_within_30_days,
    count(*) FILTER (delay <= 90) / count(*) AS share_within_90_days,
    max(delay)::INT AS longest_delay_days
FROM sales
WHERE sold_on NOT IN (DATE '1970-01-01', DATE '2099-12-31')
GROUP BY sale_month
