WITH calendar AS (
    SELECT unnest(generate_series(DATE '2018-01-01', DATE '2025-12-31', INTERVAL 1 DAY))::DATE
        AS date_id
    UNION
    SELECT date_id FROM stored_dim_date WHERE date_id IS NOT NULL
)
SELECT
    date_id,
    min(stored.dim_date_key) AS dim_date_key,
    year(date_id)::INTEGER AS calendar_year,
    quarter(date_id)::INTEGER AS calendar_quarter,
    month(date_id)::INTEGER AS calendar_month,
    week(date_id)::INTEGER AS iso_week,
    isodow(date_id)::INTEGER AS iso_weekday,
    count(fact.dim_date_key) AS fact_rows,
    coalesce(sum(units_sold), 0)::BIGINT AS units_sold,
    coalesce(sum(revenue), 0)::DECIMAL(24, 2) AS revenue
FROM calendar
LEFT JOIN stored_dim_date AS stored USING (date_id)
LEFT JOIN stored_fact AS fact ON fact.dim_date_key = stored.dim_date_key
GROUP BY date_id
