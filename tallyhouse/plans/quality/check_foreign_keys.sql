-- What staged.check_foreign_keys returns, in DuckDB SQL over the input tables.
WITH days AS (
    SELECT strftime(d, '%Y%m%d')::INT AS date_id, d::DATE AS full_date
    FROM generate_series(DATE '2024-01-01', DATE '2026-12-31', INTERVAL 1 DAY) AS series (d)
), lines AS (
    SELECT DISTINCT * FROM stg_transactions
), unmatched (table_name, column_name, value) AS (
    SELECT 'stg_transactions', 'account_id', account_id::VARCHAR
    FROM lines ANTI JOIN dim_accounts USING (account_id)
    UNION ALL
    SELECT 'stg_transactions', 'branch_id', branch_id::VARCHAR
    FROM lines ANTI JOIN dim_branches USING (branch_id)
    UNION ALL
    SELECT 'stg_transactions', 'date_id', date_id::VARCHAR
    FROM lines ANTI JOIN days USING (date_id)
    UNION ALL
    SELECT 'dim_accounts', 'customer_id', customer_id::VARCHAR
    FROM dim_accounts ANTI JOIN dim_customers USING (customer_id)
    UNION ALL
    SELECT 'stg_accounts', 'owner_email', owner_email
    FROM stg_accounts
    ANTI JOIN dim_customers c ON c.email = owner_email
    ANTI JOIN stg_customers s ON s.email = owner_email
)
SELECT table_name, 'foreign_key' AS rule, column_name, value, count(*) AS violations
FROM unmatched
WHERE value IS NOT NULL
GROUP BY ALL
