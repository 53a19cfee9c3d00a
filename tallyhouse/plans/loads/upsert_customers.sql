-- What dimensions.upsert_customers returns, in DuckDB SQL over the input tables.
WITH valid_customers AS (
    SELECT line_id, full_name[:100] AS full_name, email[:150] AS email, risk_tier[:20] AS risk_tier
    FROM stg_customers s
    WHERE length(rtrim(s.full_name, ' ')) <= 100 AND length(rtrim(s.email, ' ')) <= 150
        AND (s.risk_tier IS NULL OR length(rtrim(s.risk_tier, ' ')) <= 20)
), winners AS (
    SELECT * FROM valid_customers QUALIFY line_id = max(line_id) OVER (PARTITION BY email)
)
SELECT customer_id, coalesce(w.full_name, c.full_name) AS full_name, email,
    if(line_id IS NULL, c.risk_tier, w.risk_tier) AS risk_tier, created_at,
    CASE WHEN line_id IS NULL THEN 'unchanged'
        WHEN w.full_name <> c.full_name OR w.risk_tier IS DISTINCT FROM c.risk_tier THEN 'updated'
        ELSE 'unchanged' END AS action
FROM dim_customers c LEFT JOIN winners w USING (email)
UNION ALL
SELECT (SELECT coalesce(max(customer_id), 0) FROM dim_customers)
        + row_number() OVER (ORDER BY line_id),
    full_name, email, risk_tier, TIMESTAMP '2027-01-01', 'inserted'
FROM winners ANTI JOIN dim_customers USING (email)
