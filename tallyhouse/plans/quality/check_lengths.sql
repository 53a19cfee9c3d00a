-- What staged.check_lengths returns, in DuckDB SQL over the input tables.
WITH cells (table_name, column_name, max_length, value, line_id) AS (
    SELECT 'stg_branches', 'branch_code', 20, branch_code, line_id FROM stg_branches
    UNION SELECT 'stg_branches', 'region', 50, region, line_id FROM stg_branches
    UNION SELECT 'stg_branches', 'city', 50, city, line_id FROM stg_branches
    UNION SELECT 'stg_customers', 'full_name', 100, full_name, line_id FROM stg_customers
    UNION SELECT 'stg_customers', 'email', 150, email, line_id FROM stg_customers
    UNION SELECT 'stg_customers', 'risk_tier', 20, risk_tier, line_id FROM stg_customers
    UNION SELECT 'stg_accounts', 'account_type', 30, account_type, line_id FROM stg_accounts
    UNION
    SELECT 'stg_transactions', 'transaction_type', 30, transaction_type, line_id
    FROM stg_transactions
)
SELECT table_name, 'length' AS rule, column_name, value, count(*) AS violations
FROM cells
WHERE length(rtrim(value, ' ')) > max_length
GROUP BY ALL
