WITH sales AS (
    SELECT * FROM bronze_sales
    UNION ALL BY NAME
    SELECT * FROM bronze_increment
),
dealers AS (
    SELECT
        dealer_id,
        first(dealer_name ORDER BY dealer_name IS NULL, ingested_at DESC, dealer_name DESC) AS name
    FROM sales
    GROUP BY dealer_id
),
branches AS (
    SELECT
        branch_id,
        first(branch_name ORDER BY branch_name IS NULL, ingested_at DESC, branch_name DESC) AS name
    FROM sales
    GROUP BY branch_id
)
SELECT
    dealer_id, dealers.name AS dealer_name,
    branch_id, branches.name AS branch_name,
    model_id,
    date_id,
    revenue,
    units_sold,
    revenue::DOUBLE / nullif(units_sold, 0) AS unit_price
FROM sales
LEFT JOIN dealers USING (dealer_id)
LEFT JOIN branches USING (branch_id)
