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
)
SELECT
    revenue,
    units_sold,
    revenue::DOUBLE / nullif(units_sold, 0) AS unit_price,
    dim_dealer_key, dim_branch_key, dim_model_key, dim_date_key
FROM keyed
