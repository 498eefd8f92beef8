WITH kinds AS (
    SELECT
        column_name,
        trim(field, ' ') AS text,
        CASE
            WHEN coalesce(text, '') = '' THEN 'missing'
            WHEN regexp_full_match(text, '[+-]?[0-9]+') AND TRY_CAST(text AS BIGINT) IS NOT NULL
                THEN 'integer'
            WHEN regexp_full_match(text, '[+-]?[0-9]+\.[0-9]+') THEN 'decimal'
            WHEN regexp_full_match(text, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
                AND TRY_CAST(text AS DATE) >= DATE '1900-01-01' THEN 'date'
            ELSE 'other'
        END AS kind
    FROM (SELECT * EXCLUDE (line_id, ingested_at) FROM bronze_untyped)
    UNPIVOT INCLUDE NULLS (field FOR column_name IN (COLUMNS(*)))
),
counted AS (
    SELECT
        column_name,
        count(*) FILTER (kind = 'missing') AS missing_count,
        count(*) FILTER (kind = 'integer') AS integer_count,
        count(*) FILTER (kind = 'decimal') AS decimal_count,
        count(*) FILTER (kind = 'date') AS date_count,
        count(*) FILTER (kind = 'other') AS other_count,
        count(*) FILTER (kind <> 'missing') AS given
    FROM (DESCRIBE bronze_untyped)
    LEFT JOIN kinds USING (column_name)
    WHERE column_type = 'VARCHAR'
    GROUP BY column_name
)
SELECT
    * EXCLUDE (given),
    CASE
        WHEN given = 0 THEN 'string'
        WHEN 100 * integer_count >= 100 * given THEN 'bigint'
        WHEN 100 * (integer_count + decimal_count) >= 100 * given THEN 'decimal'
        WHEN 100 * date_count >= 100 * given THEN 'date'
        ELSE 'string'
    END AS strict_type,
    CASE
        WHEN given = 0 THEN 'string'
        WHEN 100 * integer_count >= 95 * given THEN 'bigint'
        WHEN 100 * (integer_count + decimal_count) >= 95 * given THEN 'decimal'
        WHEN 100 * date_count >= 95 * given THEN 'date'
        ELSE 'string'
    END AS likely_type
FROM counted
