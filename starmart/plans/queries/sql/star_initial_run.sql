WITH dim_dealer AS (
    SELECT
        dealer_id,
        first(dealer_name ORDER BY dealer_name IS NULL, ingested_at DESC, dealer_name DESC)
            AS dealer_name,
        row_number() OVER (ORDER BY dealer_id) AS dim_dealer_key
    FROM bronze_sales
    WHERE dealer_id IS NOT NULL
    GROUP BY dealer_id
),
dim_branch AS (
    SELECT
        branch_id,
        first(branch_name ORDER BY branch_name IS NULL, ingested_at DESC, branch_name DESC)
            AS branch_name,
        row_number() OVER (ORDER BY branch_id) AS dim_branch_key
    FROM bronze_sales
    WHERE branch_id IS NOT NULL
    GROUP BY branch_id
),
dim_model AS (
    SELECT
        model_id,
        split_part(model_id, '-', 1) AS model_category,
        row_number() OVER (ORDER BY model_id) AS dim_model_key
    FROM bronze_sales
    WHERE model_id IS NOT NULL
    GROUP BY model_id
),
dim_date AS (
    SELECT
        date_id,
        row_number() OVER (ORDER BY date_id) AS dim_date_key
    FROM bronze_sales
    WHERE date_id IS NOT NULL
    GROUP BY date_id
)
SELECT
    dim_dealer_key, dim_branch_key, dim_model_key, dim_date_key,
    dealer_id, dim_dealer.dealer_name,
    branch_id, dim_branch.branch_name,
    model_id, model_category,
    date_id,
    revenue,
    units_sold,
    revenue::DOUBLE / nullif(units_sold, 0) AS unit_price
FROM bronze_sales
LEFT JOIN dim_dealer USING (dealer_id)
LEFT JOIN dim_branch USING (branch_id)
LEFT JOIN dim_model USING (model_id)
LEFT JOIN dim_date USING (date_id)
