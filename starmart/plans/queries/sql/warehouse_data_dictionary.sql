WITH delivered AS (
    SELECT unnest([1, 2, 3]) AS load_number, * FROM bronze_sales
    UNION ALL BY NAME
    SELECT unnest([2, 3]) AS load_number, * FROM bronze_increment
),
described AS (
    SELECT load_number, unnest([
        ('silver', 'sale_id', 'bigint', count(sale_id), count(sale_id)),
        ('silver', 'branch_id', 'bigint', count(sale_id), count(branch_id)),
        ('silver', 'branch_name', 'string', count(sale_id), count(branch_name)),
        ('silver', 'dealer_id', 'bigint', count(sale_id), count(dealer_id)),
        ('silver', 'dealer_name', 'string', count(sale_id), count(dealer_name)),
        ('silver', 'model_id', 'string', count(sale_id), count(model_id)),
        ('silver', 'date_id', 'date', count(sale_id), count(date_id)),
        ('silver', 'sale_year', 'int', count(sale_id), count(sale_year)),
        ('silver', 'warranty_months', 'int', count(sale_id), count(warranty_months)),
        ('silver', 'units_sold', 'int', count(sale_id), count(units_sold)),
        ('silver', 'revenue', 'decimal(14,2)', count(sale_id), count(revenue)),
        ('silver', 'channel', 'string', count(sale_id), count(channel)),
        ('silver', 'remarks', 'string', count(sale_id), count(remarks)),
        ('silver', 'ingested_at', 'timestamp', count(sale_id), count(ingested_at)),
        ('silver', 'model_category', 'string', count(sale_id), count(model_id)),
        ('silver', 'unit_price', 'double', count(sale_id), count(revenue / nullif(units_sold, 0))),
        ('dim_dealer', 'dim_dealer_key', 'bigint', count(DISTINCT dealer_id), NULL),
        ('dim_dealer', 'dealer_id', 'bigint', count(DISTINCT dealer_id), NULL),
        ('dim_dealer', 'dealer_name', 'string', count(DISTINCT dealer_id),
            count(DISTINCT dealer_id) FILTER (dealer_name IS NOT NULL)),
        ('dim_branch', 'dim_branch_key', 'bigint', count(DISTINCT branch_id), NULL),
        ('dim_branch', 'branch_id', 'bigint', count(DISTINCT branch_id), NULL),
        ('dim_branch', 'branch_name', 'string', count(DISTINCT branch_id),
            count(DISTINCT branch_id) FILTER (branch_name IS NOT NULL)),
        ('dim_model', 'dim_model_key', 'bigint', count(DISTINCT model_id), NULL),
        ('dim_model', 'model_id', 'string', count(DISTINCT model_id), NULL),
        ('dim_model', 'model_category', 'string', count(DISTINCT model_id), NULL),
        ('dim_date', 'dim_date_key', 'bigint', count(DISTINCT date_id), NULL),
        ('dim_date', 'date_id', 'date', count(DISTINCT date_id), NULL),
        ('fact_sales', 'dim_dealer_key', 'bigint', count(sale_id), count(dealer_id)),
        ('fact_sales', 'dim_branch_key', 'bigint', count(sale_id), count(branch_id)),
        ('fact_sales', 'dim_model_key', 'bigint', count(sale_id), count(model_id)),
        ('fact_sales', 'dim_date_key', 'bigint', count(sale_id), count(date_id)),
        ('fact_sales', 'revenue', 'decimal(14,2)', count(sale_id), count(revenue)),
        ('fact_sales', 'units_sold', 'int', count(sale_id), count(units_sold)),
        ('fact_sales', 'unit_price', 'double', count(sale_id),
            count(revenue / nullif(units_sold, 0)))
    ]) AS entry
    FROM (VALUES (1), (2), (3)) AS loads (load_number)
    LEFT JOIN delivered USING (load_number)
    GROUP BY load_number
)
SELECT
    load_number,
    entry[1] AS table_name,
    entry[2] AS column_name,
    entry[3] AS data_type,
    entry[4] AS row_count,
    coalesce(entry[5], entry[4]) AS filled_rows
FROM described
WHERE load_number > 1 OR entry[2] <> 'warranty_months'
