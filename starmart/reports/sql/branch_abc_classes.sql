WITH totals AS (
    SELECT branch_id, sum(revenue)::DECIMAL(24, 2) AS revenue
    FROM stored_fact
    JOIN stored_dim_branch USING (dim_branch_key)
    WHERE branch_id IS NOT NULL
    GROUP BY branch_id
),
ranked AS (
    SELECT
        *,
        row_number() OVER best_first AS place,
        sum(revenue) OVER best_first AS running,
        sum(revenue) OVER () AS total
    FROM totals
    WHERE revenue > 0
    WINDOW best_first AS (ORDER BY revenue DESC, branch_id)
)
SELECT
    branch_id,
    revenue,
    place,
    running::DOUBLE / total::DOUBLE AS cumulative_share,
    CASE
        WHEN (running - revenue) * 100 < total * 80 THEN 'A'
        WHEN (running - revenue) * 100 < total * 95 THEN 'B'
        ELSE 'C'
    END AS abc_class
FROM ranked
