-- What dimensions.bulk_append returns, in DuckDB SQL over the input tables.
WITH valid_customers AS (
    SELECT line_id, full_name[:100] AS full_name, email[:150] AS email, risk_tier[:20] AS risk_tier
    FROM stg_customers s
    WHERE length(rtrim(s.full_name, ' ')) <= 100 AND length(rtrim(s.email, ' ')) <= 150
        AND (s.risk_tier IS NULL OR length(rtrim(s.risk_tier, ' ')) <= 20)
), new_customers AS (
    SELECT *, (SELECT coalesce(max(customer_id), 0) FROM dim_customers)
        + row_number() OVER (ORDER BY line_id) AS customer_id
    FROM valid_customers ANTI JOIN dim_customers USING (email)
    WHERE line_id IN (SELECT min(line_id) FROM valid_customers GROUP BY email)
)
SELECT * FROM dim_customers
UNION ALL
SELECT customer_id, full_name, email, risk_tier, TIMESTAMP '2027-01-01' FROM new_customers
