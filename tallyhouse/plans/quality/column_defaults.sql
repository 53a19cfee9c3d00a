-- What staged.column_defaults returns, in DuckDB SQL over the input tables.
WITH sent (table_name, column_name, total_rows, default_rows, null_rows) AS (
    SELECT 'stg_customers', 'risk_tier', count(*), count(*) FILTER (risk_tier = 'Low'),
        count(*) - count(risk_tier)
    FROM stg_customers
    UNION ALL
    SELECT 'stg_customers', 'created_at', count(*), count(*), 0 FROM stg_customers
    UNION ALL
    SELECT 'stg_accounts', 'is_active', count(*), count(*) FILTER (is_active),
        count(*) - count(is_active)
    FROM stg_accounts
    UNION ALL
    SELECT 'stg_transactions', 'execution_timestamp', count(*),
        count(*) FILTER (execution_timestamp = TIMESTAMP '2027-01-01'),
        count(*) - count(execution_timestamp)
    FROM stg_transactions
)
SELECT table_name, column_name, 'as_sent' AS variant, total_rows, default_rows, null_rows FROM sent
UNION ALL
SELECT table_name, column_name, 'omitted', total_rows, total_rows, 0 FROM sent
