WITH described AS (
    SELECT 'bronze_sales' AS delivery, * FROM (DESCRIBE bronze_sales)
    UNION ALL
    SELECT 'bronze_increment', * FROM (DESCRIBE bronze_increment)
    UNION ALL
    SELECT 'bronze_untyped', * FROM (DESCRIBE bronze_untyped)
),
typed AS (
    SELECT
        delivery,
        column_name,
        CASE column_type
            WHEN 'INTEGER' THEN 'int'
            WHEN 'VARCHAR' THEN 'string'
            WHEN 'TIMESTAMP WITH TIME ZONE' THEN 'timestamp'
            ELSE lower(column_type)
        END AS data_type
    FROM described
),
expected AS (
    SELECT unnest(['bronze_increment', 'bronze_untyped']) AS delivery, column_name, data_type
    FROM typed
    WHERE typed.delivery = 'bronze_sales'
),
filled AS (
    SELECT 'bronze_increment' AS delivery, *
    FROM (SELECT count(COLUMNS(*)) FROM bronze_increment)
    UNPIVOT (n FOR column_name IN (COLUMNS(*)))
    UNION ALL
    SELECT 'bronze_untyped', *
    FROM (SELECT count(COLUMNS(*)) FROM bronze_untyped)
    UNPIVOT (n FOR column_name IN (COLUMNS(*)))
),
found AS (
    SELECT * FROM typed JOIN filled USING (delivery, column_name)
)
SELECT
    delivery,
    column_name,
    expected.data_type AS expected_type,
    found.data_type AS found_type,
    CASE
        WHEN expected_type IS NULL THEN 'added'
        WHEN found_type IS NULL THEN 'missing'
        WHEN expected_type = found_type THEN 'same'
        ELSE 'retyped'
    END AS status,
    coalesce(n, 0) AS filled_rows
FROM expected
FULL JOIN found USING (delivery, column_name)
