WITH landed AS (
    SELECT *, (ingested_at AT TIME ZONE 'UTC')::DATE AS load_day
    FROM (SELECT * FROM bronze_sales UNION ALL BY NAME SELECT * FROM bronze_increment)
),
marked AS (
    SELECT
        *,
        load_day = min(load_day) OVER (PARTITION BY sale_id) AS first_of_sale,
        load_day = min(load_day) OVER (PARTITION BY dealer_id) AS first_of_dealer
    FROM landed
),
calendar AS (
    SELECT unnest(generate_series(min(load_day), max(load_day), INTERVAL 1 DAY))::DATE AS load_day
    FROM landed
),
daily AS (
    SELECT
        load_day,
        count(sale_id) AS row_count,
        count(DISTINCT sale_id) FILTER (first_of_sale) AS new_sales,
        count(DISTINCT dealer_id) FILTER (first_of_dealer) AS new_dealers,
        count(*) FILTER (load_day - date_id > 30) AS late_rows
    FROM calendar
    LEFT JOIN marked USING (load_day)
    GROUP BY load_day
)
SELECT
    *,
    (
        lag(row_count, 7) OVER by_day + lag(row_count, 14) OVER by_day
        + lag(row_count, 21) OVER by_day + lag(row_count, 28) OVER by_day
    ) / 4 AS usual_rows,
    coalesce(row_count < usual_rows / 2 OR row_count > usual_rows * 2, false) AS alert
FROM daily
WINDOW by_day AS (ORDER BY load_day)
