WITH typed AS (
    SELECT
        line_id,
        CASE
            WHEN regexp_full_match(sale_id, ' *[+-]?[0-9]+ *')
            THEN TRY_CAST(sale_id AS BIGINT)
        END AS sale_id,
        CASE
            WHEN regexp_full_match(branch_id, ' *[+-]?[0-9]+ *')
            THEN TRY_CAST(branch_id AS BIGINT)
        END AS branch_id,
        branch_name,
        CASE
            WHEN regexp_full_match(dealer_id, ' *[+-]?[0-9]+ *')
            THEN TRY_CAST(dealer_id AS BIGINT)
        END AS dealer_id,
        dealer_name,
        model_id,
        CASE
            WHEN regexp_full_match(date_id, ' *[0-9]{4}-[0-9]{2}-[0-9]{2} *')
                AND trim(date_id, ' ') >= '1900'
            THEN TRY_CAST(date_id AS DATE)
        END AS date_id,
        CASE
            WHEN regexp_full_match(sale_year, ' *[+-]?[0-9]+ *')
            THEN TRY_CAST(sale_year AS INTEGER)
        END AS sale_year,
        CASE
            WHEN regexp_full_match(units_sold, ' *[+-]?[0-9]+ *')
            THEN TRY_CAST(units_sold AS INTEGER)
        END AS units_sold,
        CASE
            WHEN regexp_full_match(revenue, ' *[+-]?[0-9]{1,12}(\.[0-9]{1,2})? *')
            THEN TRY_CAST(revenue AS DECIMAL(14, 2))
        END AS revenue,
        ingested_at
    FROM bronze_untyped
)
SELECT
    typed.*,
    concat_ws(
        ',',
        if(typed.branch_id IS NULL AND trim(line.branch_id, ' ') <> '', 'branch_id', NULL),
        if(typed.date_id IS NULL AND trim(line.date_id, ' ') <> '', 'date_id', NULL),
        if(typed.dealer_id IS NULL AND trim(line.dealer_id, ' ') <> '', 'dealer_id', NULL),
        if(typed.revenue IS NULL AND trim(line.revenue, ' ') <> '', 'revenue', NULL),
        if(typed.sale_id IS NULL AND trim(line.sale_id, ' ') <> '', 'sale_id', NULL),
        if(typed.sale_year IS NULL AND trim(line.sale_year, ' ') <> '', 'sale_year', NULL),
        if(typed.units_sold IS NULL AND trim(line.units_sold, ' ') <> '', 'units_sold', NULL)
    ) AS bad_columns,
    bad_columns = '' AS accepted
FROM typed
JOIN bronze_untyped AS line USING (line_id)
