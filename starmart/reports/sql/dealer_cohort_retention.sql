WITH active AS (
    SELECT DISTINCT dealer_id, date_trunc('quarter', date_id)::DATE AS quarter_start
    FROM (SELECT * FROM bronze_sales UNION ALL BY NAME SELECT * FROM bronze_increment)
    WHERE dealer_id IS NOT NULL
        AND units_sold > 0
        AND date_id NOT IN (DATE '1970-01-01', DATE '2099-12-31')
),
cohorts AS (
    SELECT
        dealer_id,
        min(quarter_start) AS cohort_start,
        count(*) OVER (PARTITION BY min(quarter_start)) AS cohort_size
    FROM active
    GROUP BY dealer_id
)
SELECT
    cohort_start,
    date_diff('quarter', cohort_start, quarter_start)::INTEGER AS quarters_since,
    count(*) AS active_dealers,
    cohort_size,
    count(*) / cohort_size AS retention
FROM active
JOIN cohorts USING (dealer_id)
GROUP BY cohort_start, quarter_start, cohort_size
