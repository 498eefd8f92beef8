WITH priced AS (
    SELECT sale_id, ingested_at, model_id, revenue::DOUBLE / units_sold AS unit_price
    FROM bronze_sales
    WHERE model_id IS NOT NULL AND revenue > 0 AND units_sold > 0
)
SELECT *, if(unit_price > median_price, 'high', 'low') AS direction
FROM priced
JOIN (SELECT model_id, median(unit_price) AS median_price FROM priced GROUP BY ALL) USING (model_id)
WHERE unit_price > 4 * median_price OR unit_price < median_price / 4
