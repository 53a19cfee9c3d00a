-- What balances.post_transaction_balances returns, in DuckDB SQL over the input tables.
SELECT transaction_id, account_id, seq, transaction_type, amount,
    (sum(if(transaction_type = 'Deposit', amount, -amount)) OVER by_arrival)::DECIMAL(25, 2)
        AS post_transaction_balance
FROM fact_transactions
WINDOW by_arrival AS (PARTITION BY account_id ORDER BY seq, transaction_id)
