SELECT
    *,
    split_part(model_id, '-', 1) AS model_category,
    revenue::DOUBLE / nullif(units_sold, 0) AS unit_price
FROM (SELECT * FROM bronze_sales UNION ALL BY NAME SELECT * FROM bronze_increment)
