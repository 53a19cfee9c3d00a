-- What stored.check_domains returns, in DuckDB SQL over the input tables.
WITH findings (table_name, rule, column_name, value) AS (
    SELECT 'fact_transactions', 'known_value', 'transaction_type', transaction_type
    FROM fact_transactions WHERE transaction_type NOT IN ('Deposit', 'Withdrawal', 'Transfer')
    UNION ALL
    SELECT 'dim_accounts', 'known_value', 'account_type', account_type
    FROM dim_accounts WHERE account_type NOT IN ('Checking', 'Savings', 'Credit')
    UNION ALL
    SELECT 'dim_customers', 'known_value', 'risk_tier', risk_tier
    FROM dim_customers WHERE risk_tier NOT IN ('Low', 'Medium', 'High')
    UNION ALL
    SELECT 'fact_transactions', 'positive', 'amount', if(amount < 0, 'negative', 'zero')
    FROM fact_transactions WHERE amount <= 0
)
SELECT *, count(*) AS violations FROM findings GROUP BY ALL
