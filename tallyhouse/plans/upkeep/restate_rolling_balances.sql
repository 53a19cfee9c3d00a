-- What refresh.restate_rolling_balances returns, in DuckDB SQL over the input tables.
WITH ledger AS (
    SELECT *, false AS is_added FROM fact_transactions
    UNION ALL
    SELECT DISTINCT *, true FROM ledger_feed ANTI JOIN fact_transactions USING (transaction_id)
), movements AS (
    SELECT *, if(transaction_type = 'Deposit', amount, -amount) AS movement
    FROM ledger JOIN dim_accounts USING (account_id) JOIN dim_customers USING (customer_id)
)
SELECT transaction_id, account_id, execution_timestamp,
    if(is_added, NULL, sum(movement) FILTER (NOT is_added) OVER by_execution)::DECIMAL(25, 2)
        AS old_balance,
    (sum(movement) OVER by_execution)::DECIMAL(25, 2) AS new_balance
FROM movements
WINDOW by_execution AS (PARTITION BY account_id ORDER BY execution_timestamp NULLS LAST)
QUALIFY old_balance IS DISTINCT FROM new_balance
