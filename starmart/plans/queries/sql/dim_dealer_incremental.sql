WITH members AS (
    SELECT
        dealer_id,
        first(dealer_name ORDER BY dealer_name IS NULL, ingested_at DESC, dealer_name DESC)
            AS dealer_name
    FROM bronze_sales
    WHERE dealer_id IS NOT NULL
    GROUP BY dealer_id
)
SELECT
    stored.dealer_id,
    if(members.dealer_id IS NULL, stored.dealer_name, members.dealer_name) AS dealer_name,
    dim_dealer_key,
    dim_dealer_key AS stored_key,
    CASE
        WHEN members.dealer_id IS NULL THEN 'kept'
        WHEN members.dealer_name IS DISTINCT FROM stored.dealer_name THEN 'updated'
        ELSE 'kept'
    END AS status
FROM stored_dim_dealer AS stored
LEFT JOIN members ON members.dealer_id = stored.dealer_id
UNION ALL
SELECT
    *,
    (SELECT greatest(max(dim_dealer_key), 0) FROM stored_dim_dealer)
        + row_number() OVER (ORDER BY dealer_id),
    NULL,
    'inserted'
FROM members
ANTI JOIN stored_dim_dealer USING (dealer_id)
