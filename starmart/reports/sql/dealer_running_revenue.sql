WITH daily AS (
    SELECT dealer_id, date_id, coalesce(sum(revenue), 0)::DECIMAL(24, 2) AS revenue
    FROM bronze_sales
    WHERE dealer_id IS NOT NULL AND date_id IS NOT NULL
    GROUP BY ALL
)
SELECT
    *,
    sum(revenue) OVER (
        PARTITION BY dealer_id ORDER BY date_id RANGE INTERVAL 27 DAYS PRECEDING
    )::DECIMAL(24, 2) AS revenue_28_days,
    sum(revenue) OVER (
        PARTITION BY dealer_id, year(date_id) ORDER BY date_id
    )::DECIMAL(24, 2) AS revenue_year_to_date
FROM daily
