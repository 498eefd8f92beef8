WITH names (dimension, member_id, name, n) AS (
    SELECT 'dealer', dealer_id, dealer_name, count(*) FROM bronze_sales GROUP BY ALL
    UNION ALL
    SELECT 'branch', branch_id, branch_name, count(*) FROM bronze_sales GROUP BY ALL
)
SELECT
    dimension,
    member_id,
    count(*) AS name_count,
    sum(n)::BIGINT AS row_count,
    first(name ORDER BY n DESC, name DESC) FILTER (name IS NOT NULL) AS usual_name,
    max(n) FILTER (name IS NOT NULL) AS usual_rows,
    row_count * (name_count - 1) AS surplus_fact_rows
FROM names
WHERE member_id IS NOT NULL
GROUP BY dimension, member_id
HAVING count(*) > 1
