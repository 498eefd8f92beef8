WITH dealer_map AS (
    SELECT dim_dealer_key, min(dim_dealer_key) OVER (PARTITION BY dealer_id) AS dealer_survivor
    FROM stored_dim_dealer
    WHERE dealer_id IS NOT NULL
    QUALIFY dealer_survivor <> dim_dealer_key
),
branch_map AS (
    SELECT dim_branch_key, min(dim_branch_key) OVER (PARTITION BY branch_id) AS branch_survivor
    FROM stored_dim_branch
    WHERE branch_id IS NOT NULL
    QUALIFY branch_survivor <> dim_branch_key
)
SELECT
    coalesce(dealer_survivor, stored_fact.dim_dealer_key) AS dim_dealer_key,
    coalesce(branch_survivor, stored_fact.dim_branch_key) AS dim_branch_key,
    dim_model_key,
    dim_date_key,
    revenue,
    units_sold,
    unit_price,
    dealer_survivor IS NOT NULL OR branch_survivor IS NOT NULL AS rekeyed
FROM stored_fact
LEFT JOIN dealer_map USING (dim_dealer_key)
LEFT JOIN branch_map USING (dim_branch_key)
