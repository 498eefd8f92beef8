WITH members (dimension, key, member_id) AS (
    SELECT 'dealer', dim_dealer_key, dealer_id::VARCHAR FROM stored_dim_dealer
    UNION ALL
    SELECT 'branch', dim_branch_key, branch_id::VARCHAR FROM stored_dim_branch
    UNION ALL
    SELECT 'model', dim_model_key, model_id::VARCHAR FROM stored_dim_model
    UNION ALL
    SELECT 'date', dim_date_key, date_id::VARCHAR FROM stored_dim_date
),
facts (dimension, key) AS (
    SELECT 'dealer', dim_dealer_key FROM stored_fact
    UNION ALL
    SELECT 'branch', dim_branch_key FROM stored_fact
    UNION ALL
    SELECT 'model', dim_model_key FROM stored_fact
    UNION ALL
    SELECT 'date', dim_date_key FROM stored_fact
),
repeated AS (
    SELECT dimension FROM members GROUP BY dimension, member_id HAVING count(member_id) > 1
),
unused AS (
    SELECT * FROM members ANTI JOIN facts USING (dimension, key)
),
mended AS (
    SELECT * FROM members
    UNION ALL BY NAME
    SELECT DISTINCT * FROM facts ANTI JOIN members USING (dimension, key) WHERE key IS NOT NULL
)
SELECT
    name AS dimension,
    (SELECT count(*) FROM mended WHERE dimension = name) AS dimension_rows,
    (SELECT count(*) FROM mended WHERE dimension = name AND member_id IS NULL) AS null_id_rows,
    (SELECT count(*) FROM repeated WHERE dimension = name) AS repeated_ids,
    (SELECT count(*) FROM unused WHERE dimension = name) AS unused_keys,
    (SELECT count(*) FROM facts WHERE dimension = name AND key IS NULL) AS null_key_facts,
    0::BIGINT AS orphan_facts,
    0::BIGINT AS orphan_keys
FROM (SELECT unnest(['dealer', 'branch', 'model', 'date']) AS name)
