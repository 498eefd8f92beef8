WITH contents AS (
    SELECT DISTINCT branch_id, date_trunc('month', date_id) AS sale_month, model_id
    FROM bronze_sales
    WHERE branch_id IS NOT NULL AND model_id IS NOT NULL AND date_id IS NOT NULL AND units_sold > 0
),
counted AS (
    SELECT *, count(*) OVER (PARTITION BY model_id) AS baskets FROM contents
)
SELECT
    a.model_id AS model_a,
    b.model_id AS model_b,
    count(*) AS baskets_both,
    a.baskets AS baskets_a,
    b.baskets AS baskets_b,
    count(*)::DOUBLE * (SELECT count(DISTINCT (branch_id, sale_month)) FROM contents)
        / (a.baskets::DOUBLE * b.baskets) AS lift
FROM counted AS a
JOIN counted AS b USING (branch_id, sale_month)
WHERE a.model_id < b.model_id
GROUP BY a.model_id, b.model_id, a.baskets, b.baskets
HAVING count(*) >= 3
