SELECT
    sale_id,
    ingested_at,
    concat_ws(
        ',',
        CASE
            WHEN dealer_id IS NULL OR branch_id IS NULL OR date_id IS NULL
                OR coalesce(model_id, '') = ''
            THEN 'missing_id'
        END,
        CASE WHEN units_sold IS NULL OR revenue IS NULL THEN 'missing_measure' END,
        CASE WHEN units_sold = 0 THEN 'zero_units' END,
        CASE
            WHEN (units_sold > 0 AND revenue < 0) OR (units_sold < 0 AND revenue > 0)
            THEN 'sign_mismatch'
        END,
        CASE WHEN sale_year <> year(date_id) THEN 'year_mismatch' END,
        CASE WHEN date_id > (ingested_at AT TIME ZONE 'UTC')::DATE THEN 'future_date' END
    ) AS reasons,
    reasons = '' AS accepted
FROM bronze_sales
