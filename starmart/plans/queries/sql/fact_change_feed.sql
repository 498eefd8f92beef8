WITH keyed AS (
    SELECT *
    FROM bronze_sales
    LEFT JOIN (
        SELECT dealer_id, min(dim_dealer_key) AS dim_dealer_key FROM stored_dim_dealer GROUP BY ALL
    ) USING (dealer_id)
    LEFT JOIN (
        SELECT branch_id, min(dim_branch_key) AS dim_branch_key FROM stored_dim_branch GROUP BY ALL
    ) USING (branch_id)
    LEFT JOIN (
        SELECT model_id, min(dim_model_key) AS dim_model_key FROM stored_dim_model GROUP BY ALL
    ) USING (model_id)
    LEFT JOIN (
        SELECT date_id, min(dim_date_key) AS dim_date_key FROM stored_dim_date GROUP BY ALL
    ) USING (date_id)
),
incoming AS (
    SELECT
        dim_dealer_key, dim_branch_key, dim_model_key, dim_date_key,
        sum(revenue)::DECIMAL(24, 2) AS revenue,
        sum(units_sold)::BIGINT AS units_sold
    FROM keyed
    GROUP BY ALL
),
stored AS (
    SELECT
        dim_dealer_key, dim_branch_key, dim_model_key, dim_date_key,
        sum(revenue)::DECIMAL(24, 2) AS revenue,
        sum(units_sold)::BIGINT AS units_sold,
        count(*) AS row_count
    FROM stored_fact
    GROUP BY ALL
)
SELECT
    incoming.* EXCLUDE (revenue, units_sold),
    if(stored.row_count IS NULL, 'insert', 'update') AS status,
    stored.revenue AS old_revenue,
    incoming.revenue AS new_revenue,
    stored.units_sold AS old_units,
    incoming.units_sold AS new_units
FROM incoming
LEFT JOIN stored
    ON stored.dim_dealer_key IS NOT DISTINCT FROM incoming.dim_dealer_key
    AND stored.dim_branch_key IS NOT DISTINCT FROM incoming.dim_branch_key
    AND stored.dim_model_key IS NOT DISTINCT FROM incoming.dim_model_key
    AND stored.dim_date_key IS NOT DISTINCT FROM incoming.dim_date_key
WHERE stored.row_count IS NULL
    OR stored.revenue IS DISTINCT FROM incoming.revenue
    OR stored.units_sold IS DISTINCT FROM incoming.units_sold
