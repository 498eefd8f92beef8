WITH members AS (
    SELECT
        dealer_id,
        first(dealer_name ORDER BY dealer_name IS NULL, ingested_at DESC, dealer_name DESC)
            AS dealer_name
    FROM bronze_sales
    WHERE dealer_id IS NOT NULL
    GROUP BY dealer_id
)
SELECT *, row_number() OVER (ORDER BY dealer_id) AS dim_dealer_key
FROM members
