WITH sales AS (
    SELECT * FROM bronze_sales UNION ALL BY NAME SELECT * FROM bronze_increment
),
dim_dealer AS (
    SELECT * FROM stored_dim_dealer
    UNION ALL BY NAME
    SELECT
        dealer_id,
        row_number() OVER (ORDER BY dealer_id) + greatest(
            (SELECT max(dim_dealer_key) FROM stored_dim_dealer),
            (SELECT max(dim_dealer_key) FROM stored_fact),
            0
        ) AS dim_dealer_key
    FROM (SELECT DISTINCT dealer_id FROM sales WHERE dealer_id IS NOT NULL)
    ANTI JOIN stored_dim_dealer USING (dealer_id)
),
dim_branch AS (
    SELECT * FROM stored_dim_branch
    UNION ALL BY NAME
    SELECT
        branch_id,
        row_number() OVER (ORDER BY branch_id) + greatest(
            (SELECT max(dim_branch_key) FROM stored_dim_branch),
            (SELECT max(dim_branch_key) FROM stored_fact),
            0
        ) AS dim_branch_key
    FROM (SELECT DISTINCT branch_id FROM sales WHERE branch_id IS NOT NULL)
    ANTI JOIN stored_dim_branch USING (branch_id)
),
dim_model AS (
    SELECT * FROM stored_dim_model
    UNION ALL BY NAME
    SELECT
        model_id,
        row_number() OVER (ORDER BY model_id) + greatest(
            (SELECT max(dim_model_key) FROM stored_dim_model),
            (SELECT max(dim_model_key) FROM stored_fact),
            0
        ) AS dim_model_key
    FROM (SELECT DISTINCT model_id FROM sales WHERE model_id IS NOT NULL)
    ANTI JOIN stored_dim_model USING (model_id)
),
dim_date AS (
    SELECT * FROM stored_dim_date
    UNION ALL BY NAME
    SELECT
        date_id,
        row_number() OVER (ORDER BY date_id) + greatest(
            (SELECT max(dim_date_key) FROM stored_dim_date),
            (SELECT max(dim_date_key) FROM stored_fact),
            0
        ) AS dim_date_key
    FROM (SELECT DISTINCT date_id FROM sales WHERE date_id IS NOT NULL)
    ANTI JOIN stored_dim_date USING (date_id)
),
dealer_names AS (
    SELECT
        dealer_id,
        first(dealer_name ORDER BY dealer_name IS NULL, ingested_at DESC, dealer_name DESC)
            AS dealer_name
    FROM sales
    WHERE dealer_id IS NOT NULL
    GROUP BY dealer_id
),
branch_names AS (
    SELECT
        branch_id,
        first(branch_name ORDER BY branch_name IS NULL, ingested_at DESC, branch_name DESC)
            AS branch_name
    FROM sales
    WHERE branch_id IS NOT NULL
    GROUP BY branch_id
),
keyed AS (
    SELECT *
    FROM sales
    LEFT JOIN (
        SELECT dealer_id, min(dim_dealer_key) AS dim_dealer_key FROM dim_dealer GROUP BY ALL
    ) USING (dealer_id)
    LEFT JOIN (
        SELECT branch_id, min(dim_branch_key) AS dim_branch_key FROM dim_branch GROUP BY ALL
    ) USING (branch_id)
    LEFT JOIN (
        SELECT model_id, min(dim_model_key) AS dim_model_key FROM dim_model GROUP BY ALL
    ) USING (model_id)
    LEFT JOIN (
        SELECT date_id, min(dim_date_key) AS dim_date_key FROM dim_date GROUP BY ALL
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
fact AS (
    SELECT * FROM incoming
    UNION ALL BY NAME
    SELECT *
    FROM stored_fact AS stored
    ANTI JOIN incoming
        ON stored.dim_dealer_key IS NOT DISTINCT FROM incoming.dim_dealer_key
        AND stored.dim_branch_key IS NOT DISTINCT FROM incoming.dim_branch_key
        AND stored.dim_model_key IS NOT DISTINCT FROM incoming.dim_model_key
        AND stored.dim_date_key IS NOT DISTINCT FROM incoming.dim_date_key
)
SELECT
    dim_dealer.dealer_id,
    if(dealer_names.dealer_id IS NULL, dim_dealer.dealer_name, dealer_names.dealer_name)
        AS dealer_name,
    dim_branch.branch_id,
    if(branch_names.branch_id IS NULL, dim_branch.branch_name, branch_names.branch_name)
        AS branch_name,
    model_id,
    date_id,
    revenue,
    units_sold
FROM fact
LEFT JOIN dim_dealer USING (dim_dealer_key)
LEFT JOIN dim_branch USING (dim_branch_key)
LEFT JOIN dim_model USING (dim_model_key)
LEFT JOIN dim_date USING (dim_date_key)
LEFT JOIN dealer_names ON dealer_names.dealer_id = dim_dealer.dealer_id
LEFT JOIN branch_names ON branch_names.branch_id = dim_branch.branch_id
