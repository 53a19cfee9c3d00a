-- What staged.check_primary_keys returns, in DuckDB SQL over the input tables.
SELECT 'stg_transactions' AS table_name, 'primary_key' AS rule, 'transaction_id' AS column_name,
    transaction_id AS value, count(*) AS violations
FROM (
    SELECT transaction_id FROM fact_transactions
    UNION ALL
    SELECT transaction_id FROM (SELECT DISTINCT * FROM stg_transactions)
)
GROUP BY transaction_id
HAVING count(*) > 1 OR transaction_id IS NULL
