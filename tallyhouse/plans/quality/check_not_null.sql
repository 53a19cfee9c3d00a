-- What staged.check_not_null returns, in DuckDB SQL over the input tables.
WITH lines AS (
    SELECT DISTINCT * FROM stg_transactions
), counts (table_name, column_name, rows_checked, filled) AS (
    SELECT 'stg_branches', 'branch_code', count(*), count(branch_code) FROM stg_branches
    UNION SELECT 'stg_branches', 'region', count(*), count(region) FROM stg_branches
    UNION SELECT 'stg_branches', 'city', count(*), count(city) FROM stg_branches
    UNION SELECT 'stg_customers', 'full_name', count(*), count(full_name) FROM stg_customers
    UNION SELECT 'stg_customers', 'email', count(*), count(email) FROM stg_customers
    UNION SELECT 'stg_accounts', 'account_type', count(*), count(account_type) FROM stg_accounts
    UNION SELECT 'stg_accounts', 'opened_date', count(*), count(opened_date) FROM stg_accounts
    UNION SELECT 'stg_transactions', 'amount', count(*), count(amount) FROM lines
    UNION
    SELECT 'stg_transactions', 'transaction_type', count(*), count(transaction_type) FROM lines
)
SELECT table_name, 'not_null' AS rule, column_name, rows_checked,
    rows_checked - filled AS violations
FROM counts
