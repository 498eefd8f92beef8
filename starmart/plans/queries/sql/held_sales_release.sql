WITH dealer_keys AS (
    SELECT dealer_id, min(dim_dealer_key) AS dim_dealer_key FROM stored_dim_dealer GROUP BY ALL
    UNION ALL
    SELECT
        dealer_id,
        (SELECT greatest(max(dim_dealer_key), 0) FROM stored_dim_dealer)
            + row_number() OVER (ORDER BY dealer_id)
    FROM (SELECT dealer_id FROM bronze_sales EXCEPT SELECT dealer_id FROM stored_dim_dealer)
    WHERE dealer_id IS NOT NULL
),
branch_keys AS (
    SELECT branch_id, min(dim_branch_key) AS dim_branch_key FROM stored_dim_branch GROUP BY ALL
    UNION ALL
    SELECT
        branch_id,
        (SELECT greatest(max(dim_branch_key), 0) FROM stored_dim_branch)
            + row_number() OVER (ORDER BY branch_id)
    FROM (SELECT branch_id FROM bronze_sales EXCEPT SELECT branch_id FROM stored_dim_branch)
    WHERE branch_id IS NOT NULL
),
model_keys AS (
    SELECT model_id, min(dim_model_key) AS dim_model_key FROM stored_dim_model GROUP BY ALL
    UNION ALL
    SELECT
        model_id,
        (SELECT greatest(max(dim_model_key), 0) FROM stored_dim_model)
            + row_number() OVER (ORDER BY model_id)
    FROM (SELECT model_id FROM bronze_sales EXCEPT SELECT model_id FROM stored_dim_model)
    WHERE model_id IS NOT NULL
),
date_keys AS (
    SELECT date_id, min(dim_date_key) AS dim_date_key FROM stored_dim_date GROUP BY ALL
    UNION ALL
    SELECT
        date_id,
        (SELECT greatest(max(dim_date_key), 0) FROM stored_dim_date)
            + row_number() OVER (ORDER BY date_id)
    FROM (SELECT date_id FROM bronze_sales EXCEPT SELECT date_id FROM stored_dim_date)
    WHERE date_id IS NOT NULL
)
SELECT
    sale_id,
    dim_dealer_key, dim_branch_key, dim_model_key, dim_date_key,
    revenue,
    units_sold,
    concat_ws(
        ',',
        if(branch_id IS NOT NULL AND dim_branch_key IS NULL, 'branch', NULL),
        if(date_id IS NOT NULL AND dim_date_key IS NULL, 'date', NULL),
        if(dealer_id IS NOT NULL AND dim_dealer_key IS NULL, 'dealer', NULL),
        if(model_id IS NOT NULL AND dim_model_key IS NULL, 'model', NULL)
    ) AS waiting_for
FROM bronze_increment
LEFT JOIN dealer_keys USING (dealer_id)
LEFT JOIN branch_keys USING (branch_id)
LEFT JOIN model_keys USING (model_id)
LEFT JOIN date_keys USING (date_id)
