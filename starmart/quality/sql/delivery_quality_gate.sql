WITH sales AS (
    SELECT 'bronze_sales' AS delivery, * FROM bronze_sales
    UNION ALL BY NAME
    SELECT 'bronze_increment' AS delivery, * FROM bronze_increment
),
limits (rule, max_percent) AS (
    VALUES
        ('missing_id', 8), ('missing_measure', 5), ('zero_units', 2),
        ('sign_mismatch', 1), ('year_mismatch', 5), ('future_date', 1)
),
checks AS (
    SELECT unnest(['bronze_sales', 'bronze_increment']) AS delivery, * FROM limits
)
SELECT
    delivery,
    rule,
    count(sale_id) FILTER (
        CASE rule
            WHEN 'missing_id' THEN dealer_id IS NULL OR branch_id IS NULL OR date_id IS NULL
                OR coalesce(model_id, '') = ''
            WHEN 'missing_measure' THEN units_sold IS NULL OR revenue IS NULL
            WHEN 'zero_units' THEN units_sold = 0
            WHEN 'sign_mismatch'
                THEN (units_sold > 0 AND revenue < 0) OR (units_sold < 0 AND revenue > 0)
            WHEN 'year_mismatch' THEN sale_year <> year(date_id)
            WHEN 'future_date' THEN date_id > (ingested_at AT TIME ZONE 'UTC')::DATE
        END
    ) AS broken_rows,
    count(sale_id) AS row_count,
    max_percent,
    100 * broken_rows <= max_percent * row_count AS passed
FROM checks
LEFT JOIN sales USING (delivery)
GROUP BY delivery, rule, max_percent
