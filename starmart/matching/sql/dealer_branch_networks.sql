WITH RECURSIVE holders AS (
    SELECT DISTINCT dealer_id, branch_id FROM bronze_sales WHERE dealer_id IS NOT NULL
),
links AS (
    SELECT DISTINCT a.dealer_id, b.dealer_id AS neighbour
    FROM holders AS a
    JOIN holders AS b USING (branch_id)
),
reached (dealer_id, other) AS (
    SELECT dealer_id, dealer_id FROM holders
    UNION
    SELECT reached.dealer_id, neighbour FROM reached JOIN links ON links.dealer_id = other
),
members AS (
    SELECT dealer_id, min(other) AS network_id FROM reached GROUP BY dealer_id
),
networks AS (
    SELECT
        network_id,
        count(DISTINCT dealer_id) AS dealer_count,
        count(DISTINCT branch_id) AS branch_count,
        coalesce(sum(revenue), 0)::DECIMAL(24, 2) AS network_revenue
    FROM bronze_sales
    JOIN members USING (dealer_id)
    GROUP BY network_id
)
SELECT * FROM members JOIN networks USING (network_id)
