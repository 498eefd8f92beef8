WITH daily_names AS (
    SELECT
        dealer_id,
        (ingested_at AT TIME ZONE 'UTC')::DATE AS load_day,
        first(dealer_name ORDER BY ingested_at DESC, dealer_name DESC) AS name
    FROM bronze_sales
    WHERE dealer_id IS NOT NULL AND dealer_name IS NOT NULL
    GROUP BY ALL
),
current_names AS (
    SELECT dealer_id, arg_max(name, load_day) AS name FROM daily_names GROUP BY dealer_id
)
SELECT
    sale_id,
    ingested_at,
    sales.dealer_id,
    date_id,
    revenue,
    daily_names.name AS name_at_sale,
    current_names.name AS current_name
FROM bronze_sales AS sales
ASOF LEFT JOIN daily_names ON sales.dealer_id = daily_names.dealer_id AND date_id >= load_day
LEFT JOIN current_names ON sales.dealer_id = current_names.dealer_id
