WITH RECURSIVE holders AS (
    SELECT DISTINCT
        dealer_id,
        nullif(trim(regexp_replace(lower(dealer_name), ' +', ' ', 'g'), ' '), '') AS name
    FROM (
        SELECT dealer_id, dealer_name FROM bronze_sales
        UNION SELECT dealer_id, dealer_name FROM bronze_increment
        UNION SELECT dealer_id, dealer_name FROM stored_dim_dealer
    )
    WHERE dealer_id IS NOT NULL
),
links AS (
    SELECT DISTINCT a.dealer_id, b.dealer_id AS neighbour
    FROM holders AS a
    JOIN holders AS b USING (name)
),
reached (dealer_id, other) AS (
    SELECT dealer_id, dealer_id FROM holders
    UNION
    SELECT reached.dealer_id, neighbour FROM reached JOIN links ON links.dealer_id = other
)
SELECT
    dealer_id,
    min(other) AS master_dealer_id,
    count(*) OVER (PARTITION BY min(other)) AS group_size
FROM reached
GROUP BY dealer_id
