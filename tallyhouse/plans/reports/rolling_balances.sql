-- What balances.rolling_balances returns, in DuckDB SQL over the input tables.
SELECT account_id, full_name, execution_timestamp, transaction_type, amount,
    (sum(if(transaction_type = 'Deposit', amount, -amount)) OVER by_execution)::DECIMAL(25, 2)
        AS calculated_rolling_balance
FROM fact_transactions JOIN dim_accounts USING (account_id) JOIN dim_customers USING (customer_id)
WINDOW by_execution AS (PARTITION BY account_id ORDER BY execution_timestamp NULLS LAST)
