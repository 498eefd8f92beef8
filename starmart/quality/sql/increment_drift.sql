WITH deliveries AS (
    SELECT *, 1 AS delivery FROM bronze_sales
    UNION ALL BY NAME
    SELECT *, 2 AS delivery FROM bronze_increment
),
features (feature, feature_value, delivery) AS (
    SELECT 'model_category', split_part(model_id, '-', 1), delivery FROM deliveries
    UNION ALL
    SELECT 'channel', channel, delivery FROM deliveries
    UNION ALL
    SELECT 'units_sold', units_sold::VARCHAR, delivery FROM deliveries
),
counted AS (
    SELECT
        feature,
        feature_value,
        count(*) FILTER (delivery = 1) AS base_rows,
        count(*) FILTER (delivery = 2) AS new_rows
    FROM features
    GROUP BY ALL
),
shares AS (
    SELECT
        *,
        (base_rows + 1) / sum(base_rows + 1) OVER (PARTITION BY feature) AS base_share,
        (new_rows + 1) / sum(new_rows + 1) OVER (PARTITION BY feature) AS new_share
    FROM counted
)
SELECT
    * EXCLUDE (base_share, new_share),
    sum((new_share - base_share) * ln(new_share / base_share)) OVER (PARTITION BY feature)
        AS stability_index
FROM shares
