SELECT 'dealer' AS dimension, dealer_id::VARCHAR AS member_id, dealer_name AS attribute
FROM bronze_sales
UNION
SELECT 'branch', branch_id::VARCHAR, branch_name FROM bronze_sales
UNION
SELECT 'model', model_id, split_part(model_id, '-', 1) FROM bronze_sales
UNION
SELECT 'date', date_id::VARCHAR, NULL FROM bronze_sales
