-- What dimensions.append_returning_keys returns, in DuckDB SQL over the input tables.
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
), owners AS (
    SELECT email, min(customer_id) AS customer_id, false AS is_new FROM dim_customers GROUP BY email
    UNION ALL
    SELECT email, customer_id, true FROM new_customers
)
SELECT line_id,
    (SELECT coalesce(max(account_id), 0) FROM dim_accounts) + row_number() OVER (ORDER BY line_id)
        AS account_id,
    customer_id, coalesce(is_new, false) AS new_customer,
    account_type[:30] AS account_type, is_active, opened_date
FROM stg_accounts s LEFT JOIN owners ON email = owner_email
WHERE length(rtrim(s.account_type, ' ')) <= 30 AND opened_date IS NOT NULL
    AND (owner_email IS NULL OR customer_id IS NOT NULL)
