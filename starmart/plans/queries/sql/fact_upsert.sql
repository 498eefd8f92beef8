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
)
SELECT
    *,
    revenue::DOUBLE / nullif(units_sold, 0) AS unit_price,
    CASE
        WHEN EXISTS (
            SELECT 1
            FROM stored_fact AS stored
            WHERE stored.dim_dealer_key IS NOT DISTINCT FROM incoming.dim_dealer_key
                AND stored.dim_branch_key IS NOT DISTINCT FROM incoming.dim_branch_key
                AND stored.dim_model_key IS NOT DISTINCT FROM incoming.dim_model_key
                AND stored.dim_date_key IS NOT DISTINCT FROM incoming.dim_date_key
        ) THEN 'updated'
        ELSE 'inserted'
    END AS status
FROM incoming
UNION ALL BY NAME
SELECT *, 'kept' AS status
FROM stored_fact AS stored
ANTI JOIN incoming
    ON stored.dim_dealer_key IS NOT DISTINCT FROM incoming.dim_dealer_key
    AND stored.dim_branch_key IS NOT DISTINCT FROM incoming.dim_branch_key
    AND stored.dim_model_key IS NOT DISTINCT FROM incoming.dim_model_key
    AND stored.dim_date_key IS NOT DISTINCT FROM incoming.dim_date_key
